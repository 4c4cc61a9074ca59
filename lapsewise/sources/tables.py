"""Typed panel tables: creation, full loads, and idempotent merges of arriving batches.

Merges keep a table as a folder of Parquet files partitioned by a column
(the instalment month for the panel).  A batch rewrites only the partitions
it touches: their rows that share a key with the batch are reduced with it to
one winning row per key, the others stay as they are, and both are saved beside
the table and then written over the old partitions.  A merge that stopped while it replaced partitions is finished
from the saved rows before the next one starts.  Re-merging a batch gives the
same table, so a stopped run can simply be repeated.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce as fold

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsewise.schema import FEED_COLUMNS, FEED_SCHEMA
from lapsewise.sources.feed import normalized_feed_columns


def panel_table_ddl(schema: T.StructType = FEED_SCHEMA) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


def create_panel_table(
    spark: SparkSession,
    table: str = "sip_transactions",
    database: str = "lapsewise",
    location: str | None = None,
    buckets: int | None = None,
) -> str:
    """Creates the database and the typed panel table if absent; returns the qualified name.

    With ``buckets`` the table is bucketed and sorted by investor, so per-investor
    windows over it need no shuffle.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    layout = ""
    if buckets:
        layout = f" CLUSTERED BY (investor_id) SORTED BY (investor_id, month_date) INTO {int(buckets)} BUCKETS"
    name = f"{database}.{table}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({panel_table_ddl()}) USING parquet{layout}")
    return name


def load_panel_table(
    panel: DataFrame,
    table: str = "sip_transactions",
    database: str = "lapsewise",
    location: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Replaces the contents of the typed panel table with ``panel`` and verifies the row count."""
    spark = panel.sparkSession
    name = create_panel_table(spark, table, database, location, buckets)
    # Each bucket is then written by one task, not by every task.
    by_bucket = [buckets, "investor_id"] if buckets else ["investor_id"]
    sent = Observation()
    rows = panel.select(*FEED_COLUMNS).repartition(*by_bucket).observe(sent, F.count(F.lit(1)).alias("rows"))
    rows.write.insertInto(name, overwrite=True)
    expected = sent.get["rows"]
    spark.catalog.refreshTable(name)
    loaded = scan_panel_table(spark, name)
    got = loaded.count()
    if got != expected:
        raise RuntimeError(f"{name} holds {got} rows after the load, expected {expected}")
    return loaded


def scan_panel_table(
    spark: SparkSession,
    name: str = "lapsewise.sip_transactions",
    columns: tuple[str, ...] = FEED_COLUMNS,
    first_month=None,
    last_month=None,
) -> DataFrame:
    """Scans the panel table, keeping ``columns`` and, when given, the months in [first, last].

    The projection and the month range are plain expressions on the table, so
    they reach the Parquet scan as the read schema and pushed filters.
    """
    scan = spark.table(name)
    if first_month is not None:
        scan = scan.filter(F.col("month_date") >= F.lit(first_month))
    if last_month is not None:
        scan = scan.filter(F.col("month_date") <= F.lit(last_month))
    return scan.select(*columns)


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path for it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, columns: tuple[str, ...]) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*columns)


def _replace_partitions(spark: SparkSession, saved: str, path: str, partition_column: str) -> None:
    """Writes the rows saved by a merge over the table's partitions, then marks the merge as applied."""
    # The scan packs small files together, so each partition gets few files without a shuffle.
    spark.read.parquet(saved).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_column).parquet(path)
    fs, mark = _file_system(spark, f"{saved}/_APPLIED")
    fs.create(mark).close()


def finish_stopped_merge(spark: SparkSession, path: str, partition_column: str) -> None:
    """Applies a merge whose rows were saved in full but may not all have reached the table."""
    fs, merges = _file_system(spark, f"{path}/_merges")
    for status in fs.listStatus(merges) if fs.exists(merges) else []:
        saved = status.getPath().toString()
        if _exists(spark, f"{saved}/_SUCCESS") and not _exists(spark, f"{saved}/_APPLIED"):
            _replace_partitions(spark, saved, path, partition_column)


def _matching(rows: DataFrame, others: DataFrame, keys: tuple[str, ...], how: str) -> DataFrame:
    """Semi or anti join of ``rows`` with the keys of ``others``; NULL keys match each other."""
    other = others.select(*[F.col(k).alias(f"_other_{k}") for k in keys])
    return rows.join(other, fold(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_other_{k}")) for k in keys]), how)


def merge_partitions(
    batch: DataFrame,
    path: str,
    partition_column: str,
    keys: tuple[str, ...],
    reduce,
    schema: T.StructType,
    columns: tuple[str, ...],
) -> None:
    """Merges ``batch`` into the partitioned table at ``path``, rewriting only touched partitions.

    ``reduce`` maps the union of stored and incoming rows to the rows to keep.  Only
    rows that are equal in ``keys`` may bear on each other, so stored rows whose keys
    the batch lacks are copied without a shuffle; the keys in both are found first.
    The list of touched partition values is collected to the driver; it is
    bounded by the number of partitions, not by the data.  One merge may run at
    a time, and ``reduce`` must leave a row in every touched partition.
    """
    spark = batch.sparkSession
    name, exists = uuid.uuid4().hex, _exists(spark, path)
    staged, saved = f"{path}/_staged/{name}", f"{path}/_merges/{name}"
    batch = batch.select(*columns)
    batch.write.parquet(f"{staged}/rows")
    incoming = spark.read.schema(batch.schema).parquet(f"{staged}/rows")
    touched = [r[0] for r in incoming.select(partition_column).distinct().collect()]
    if touched:
        if exists:
            finish_stopped_merge(spark, path, partition_column)
            stored = read_partitioned(spark, path, schema, columns).filter(F.col(partition_column).isin(touched))
            _matching(stored.select(*keys), incoming, keys, "left_semi").write.parquet(f"{staged}/keys")
            shared = spark.read.schema(stored.select(*keys).schema).parquet(f"{staged}/keys")
            changed = reduce(_matching(stored, shared, keys, "left_semi").unionByName(incoming)).select(*columns)
            merged = changed.unionByName(_matching(stored, shared, keys, "left_anti"))
        else:
            merged = reduce(incoming).select(*columns)
        merged.write.parquet(saved)
        _replace_partitions(spark, saved, path, partition_column)
    for folder in (staged, saved):
        fs, own = _file_system(spark, folder)
        fs.delete(own, True)


def latest_arrival(rows: DataFrame) -> DataFrame:
    """The clean panel with all its columns: per (investor, month) the latest delivery.

    Its row is taken whole, which shuffles less than ``clean_panel`` when every column is wanted.
    """
    latest = latest_by_key(rows, ["investor_id", "month_date"], "received_at")
    return latest.select(*normalized_feed_columns(latest))


def commit_log_path(path: str) -> str:
    return f"{path.rstrip('/')}/_merge_log"


def committed_batches(spark: SparkSession, path: str) -> dict[str, str]:
    """Batch ids already merged into the table at ``path``, with their last arrival stamp."""
    log = commit_log_path(path)
    if not _exists(spark, log):
        return {}
    return {r["batch_id"]: r["last_arrival"] for r in spark.read.schema("batch_id string, last_arrival string").json(log).collect()}


def record_batch(spark: SparkSession, path: str, batch_id: str, last_arrival: str) -> None:
    """Appends one entry to the table's merge log, written only after the batch's data."""
    record = json.dumps({"batch_id": batch_id, "last_arrival": last_arrival})
    spark.createDataFrame([(record,)], "value string").coalesce(1).write.mode("append").text(commit_log_path(path))


def merge_feed_batch(feed_batch: DataFrame, path: str, batch_id: str) -> None:
    """Merges one raw feed batch into the panel table at ``path``; the latest arrival wins.

    The last arrival is found while the merge reads the batch, which it does once.
    """
    arrival = Observation()
    observed = feed_batch.observe(arrival, F.max("received_at").cast("string").alias("last"))
    merge_partitions(observed, path, "month_date", ("investor_id", "month_date"), latest_arrival, FEED_SCHEMA, FEED_COLUMNS)
    record_batch(feed_batch.sparkSession, path, batch_id, arrival.get["last"] or "")


def arrival_batches(feed: DataFrame, unit: str = "quarter") -> list[tuple[str, DataFrame]]:
    """Cuts the feed by arrival time into ``unit`` periods, oldest first.

    Only the list of period starts reaches the driver (one value per period).
    """
    period = F.date_trunc(unit, F.col("received_at"))
    starts = [r[0] for r in feed.select(period.alias("p")).distinct().orderBy("p").collect() if r[0] is not None]
    out = []
    for start in starts:
        out.append((start.strftime("%Y-%m-%dT%H:%M:%S"), feed.filter(period == F.lit(start))))
    return out


def upsert_feed(feed: DataFrame, path: str, unit: str = "quarter") -> DataFrame:
    """Merges the feed into the panel table batch by batch in arrival order, skipping merged batches.

    A restart after a stop re-reads the merge log and repeats only the batches
    not yet recorded; repeating a recorded one would change nothing either.
    """
    spark = feed.sparkSession
    done = committed_batches(spark, path)
    for batch_id, batch in arrival_batches(feed, unit):
        if batch_id in done:
            continue
        merge_feed_batch(batch, path, batch_id)
    return read_partitioned(spark, path, FEED_SCHEMA, FEED_COLUMNS)


def latest_by_key(rows: DataFrame, keys: list[str], by: str, descending: bool = True) -> DataFrame:
    """Keeps one row per key: the one with the largest ``by`` (or the smallest, with ``descending=False``).

    An aggregate rather than a window, so rows of a key combine map-side and a
    hot key never lands whole in one task.  NULLs in ``by`` sort as in an
    ordered window: last when descending, first when ascending.
    """
    rest = [c for c in rows.columns if c not in keys]
    ordering = F.struct(F.col(by).isNotNull(), F.col(by))
    pick = F.max_by if descending else F.min_by
    picked = rows.groupBy(*keys).agg(pick(F.struct(*rest), ordering).alias("_row"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in rows.columns])
