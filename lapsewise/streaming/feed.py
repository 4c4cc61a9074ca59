"""Keeping the panel current from the feed: a streaming merge and monthly incremental labelling."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsewise.functions.exprs import MISSED
from lapsewise.operators.common import investor_window, running
from lapsewise.schema import FEED_SCHEMA, PANEL_COLUMNS, PANEL_SCHEMA
from lapsewise.sources.feed import clean_panel
from lapsewise.sources.tables import _exists, _file_system, merge_feed_batch, read_partitioned


def panel_append(feed_stream: DataFrame, table: str, checkpoint: str, trigger_once: bool = True) -> None:
    """Merges every micro-batch of the feed into the panel table; the latest arrival wins.

    The merge is idempotent and order-free, so the final table equals the clean
    panel whatever the micro-batch boundaries, and a micro-batch replayed after
    a restart changes nothing.
    """

    def sink(batch: DataFrame, epoch: int) -> None:
        merge_feed_batch(batch, table, f"epoch-{epoch}")

    writer = feed_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    query = writer.trigger(availableNow=True).start() if trigger_once else writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Incremental lapse labelling ---------------------------------------------------------

STATE_SCHEMA = T.StructType(
    [
        T.StructField("investor_id", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("run", T.IntegerType()),
        T.StructField("lapse_month", T.DateType()),
    ]
)


def _month_key(month: dt.date) -> str:
    return month.strftime("%Y-%m-%d")


def _state_path(root: str, month: dt.date) -> str:
    return f"{root}/state/run={_month_key(month)}"


def _rows_path(root: str) -> str:
    return f"{root}/rows"


def label_month(feed: DataFrame, root: str, month: dt.date, previous: dt.date | None, k: int = 3) -> None:
    """Labels the rows dated in one calendar month from the state saved after the previous month.

    The run reads only the feed rows of that month (the range reaches the scan) and
    the previous state.  Per investor the state holds the row position, the open miss
    run and the lapse month once lapsed.  Rows after a lapse are dropped.  Outputs are
    the month's rows and a new state, both overwritten in place, so repeating a
    stopped month gives the same result.  Earlier rows stay as they are: the lapse
    months in the state are put on all rows of an investor when the table is read.
    """
    spark = feed.sparkSession
    following = months_between(month, month + dt.timedelta(days=31))[1]
    rows = clean_panel(feed.filter((F.col("month_date") >= F.lit(month)) & (F.col("month_date") < F.lit(following)))).select(*PANEL_COLUMNS)
    if previous is not None and _exists(spark, _state_path(root, previous)):
        state = spark.read.schema(STATE_SCHEMA).parquet(_state_path(root, previous))
    else:
        state = spark.createDataFrame([], STATE_SCHEMA)
    w = investor_window()
    missed = F.coalesce(F.col("payment_status") == MISSED, F.lit(False))
    # A run goes on from the state until the month's first row that is no miss.
    broken = F.max(F.when(~missed, F.col("_n"))).over(running(w))
    step = (
        rows.join(state, "investor_id", "left")
        .filter(F.col("lapse_month").isNull())
        .withColumn("_n", F.row_number().over(w))
        .withColumn("_run", F.col("_n") - F.coalesce(broken, -F.coalesce("run", F.lit(0))))
        .withColumn("_lapse_n", F.min(F.when(missed & (F.col("_run") == k), F.col("_n"))).over(Window.partitionBy("investor_id")))
        .filter(F.col("_lapse_n").isNull() | (F.col("_n") <= F.col("_lapse_n")))
        .withColumn("tenure_months", (F.coalesce("pos", F.lit(0)) + F.col("_n")).cast("int"))
        .select(
            *PANEL_COLUMNS,
            F.col("tenure_months").alias("pos"),
            F.col("_run").cast("int").alias("run"),
            F.when(F.col("_n") == F.col("_lapse_n"), F.col("month_date")).alias("lapse_month"),
        )
    )
    # The rows are stored with the state after each, so the new state comes from them and the old one.
    path = f"{_rows_path(root)}/run={_month_key(month)}"
    step.write.mode("overwrite").parquet(path)
    moved = state.unionByName(spark.read.schema(step.schema).parquet(path).select(*STATE_SCHEMA.names))
    latest = moved.groupBy("investor_id").agg(F.max("pos").alias("pos"), F.max_by("run", "pos").alias("run"), F.max("lapse_month").alias("lapse_month"))
    latest.write.mode("overwrite").parquet(_state_path(root, month))


def months_between(first: dt.date, last: dt.date) -> list[dt.date]:
    out, m = [], dt.date(first.year, first.month, 1)
    while m <= last:
        out.append(m)
        m = dt.date(m.year + (m.month // 12), m.month % 12 + 1, 1)
    return out


def completed_months(spark: SparkSession, root: str) -> set[str]:
    """Months whose state snapshot was fully written (its success marker exists)."""
    done = set()
    if not _exists(spark, f"{root}/state"):
        return done
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(f"{root}/state")
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if name.startswith("run=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.add(name[4:])
    return done


def incremental_lapse_labeling(feed: DataFrame, root: str, first: dt.date, last: dt.date, k: int = 3) -> DataFrame:
    """Runs ``label_month`` for each month from ``first`` to ``last``, skipping completed months.

    A month counts as completed once its state snapshot is committed; a run
    that stopped before that is repeated from the previous snapshot.  The feed is first
    laid out by month, so that each run scans its own month and not the whole feed.
    """
    spark = feed.sparkSession
    done = completed_months(spark, root)
    months = months_between(first, last)
    due = [m for m in months if _month_key(m) not in done]
    if due:
        start = F.trunc("month_date", "month")
        by_month = f"{root}/feed/{uuid.uuid4().hex}"
        feed.withColumn("month", start).filter(F.col("month").isin(due)).write.partitionBy("month").parquet(by_month)
        feed = spark.read.schema(T.StructType([*feed.schema, T.StructField("month", T.DateType())])).parquet(by_month)
        for month in due:
            i = months.index(month)
            label_month(feed.filter(F.col("month") == F.lit(month)), root, month, months[i - 1] if i else None, k)
        fs, own = _file_system(spark, by_month)
        fs.delete(own, True)
    return read_labelled(spark, root)


def read_labelled(spark: SparkSession, root: str) -> DataFrame:
    """All rows labelled so far, each with the lapse that its investor has come to by now."""
    last = max(completed_months(spark, root))
    lapses = spark.read.schema(STATE_SCHEMA).parquet(f"{root}/state/run={last}").filter("lapse_month IS NOT NULL").select("investor_id", "lapse_month")
    labels = {"discontinued": F.when(F.col("lapse_month").isNull(), 0).otherwise(1), "discontinuation_date": F.col("lapse_month")}
    rows = read_partitioned(spark, _rows_path(root), PANEL_SCHEMA, PANEL_COLUMNS).join(lapses, "investor_id", "left")
    return rows.select(*[labels.get(c, F.col(c)).alias(c) for c in PANEL_COLUMNS])


def feed_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    from lapsewise.streaming.sources import stream_parquet

    return stream_parquet(spark, path, FEED_SCHEMA, files_per_trigger)
