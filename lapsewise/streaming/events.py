"""Streaming jobs over the mandate debit stream.

Each job reads the events as a stream, keeps what it must remember between
micro-batches (in Spark's state store or in its output table), checkpoints
its progress, and writes to a table through ``foreachBatch`` merges that are
idempotent, so a replayed micro-batch after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsewise.schema import EVENTS_SCHEMA
from lapsewise.sources.tables import _exists, latest_by_key, merge_partitions

EVENT_COLUMNS = tuple(f.name for f in EVENTS_SCHEMA.fields)


def _run(stream: DataFrame, sink, checkpoint: str, output_mode: str = "append", trigger_once: bool = True) -> None:
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    query = writer.trigger(availableNow=True).start() if trigger_once else writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Deduplicated events ------------------------------------------------------------


def merge_unique_events(batch: DataFrame, table: str) -> None:
    """Merges a batch of events into the event table: one row per id, the earliest ingest kept.

    The table is partitioned by due month; a resend has the same due month as
    its original, so only the partitions the batch touches are compared.
    """
    merge_partitions(batch, table, "due_month", ("event_id",), _earliest_ingest, EVENTS_SCHEMA, EVENT_COLUMNS)


def _earliest_ingest(rows: DataFrame) -> DataFrame:
    return latest_by_key(rows, ["event_id"], "ingest_time", descending=False)


def dedup_events(events: DataFrame, table: str, checkpoint: str, trigger_once: bool = True) -> None:
    """Writes each debit outcome once from a stream that resends events."""
    _run(events, lambda batch, _epoch: merge_unique_events(batch, table), checkpoint, trigger_once=trigger_once)


def read_unique_events(spark, table: str) -> DataFrame:
    return spark.read.schema(EVENTS_SCHEMA).parquet(table).select(*EVENT_COLUMNS)


# Running status counts -----------------------------------------------------------

COUNT_COLUMNS = ("due_month", "scheme_code", "events", "paid_events", "missed_events", "missed_amount", "epoch")
COUNT_SCHEMA = T.StructType(
    [
        T.StructField("due_month", T.DateType()),
        T.StructField("scheme_code", T.StringType()),
        T.StructField("events", T.LongType()),
        T.StructField("paid_events", T.LongType()),
        T.StructField("missed_events", T.LongType()),
        T.StructField("missed_amount", T.LongType()),
        T.StructField("epoch", T.LongType()),
    ]
)


def status_counts(events: DataFrame) -> DataFrame:
    """Per (due month, scheme): distinct events, paid and missed events and the missed amount.

    Resent ids are dropped by streaming deduplication on ``event_id``, whose
    state lives in the checkpoint; late events simply update their month.
    """
    unique = events.dropDuplicates(["event_id"])
    return unique.groupBy("due_month", "scheme_code").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("payment_status") == "Paid").alias("paid_events"),
        F.count_if(F.col("payment_status") == "Missed").alias("missed_events"),
        F.coalesce(F.sum(F.when(F.col("payment_status") == "Missed", F.col("amount"))), F.lit(0)).cast("bigint").alias("missed_amount"),
    )


def merge_counts(batch: DataFrame, epoch: int, table: str) -> None:
    """Upserts the updated count rows of one micro-batch; a newer epoch replaces an older row."""
    stamped = batch.withColumn("epoch", F.lit(epoch).cast("bigint"))
    merge_partitions(stamped, table, "due_month", ("due_month", "scheme_code"), _newest_epoch, COUNT_SCHEMA, COUNT_COLUMNS)


def _newest_epoch(rows: DataFrame) -> DataFrame:
    return latest_by_key(rows, ["due_month", "scheme_code"], "epoch")


def monthly_status_counts(events: DataFrame, table: str, checkpoint: str, trigger_once: bool = True) -> None:
    _run(
        status_counts(events),
        lambda batch, epoch: merge_counts(batch, epoch, table),
        checkpoint,
        output_mode="update",
        trigger_once=trigger_once,
    )


def read_counts(spark, table: str) -> DataFrame:
    return spark.read.schema(COUNT_SCHEMA).parquet(table).select(*COUNT_COLUMNS[:-1])


# Miss alerts --------------------------------------------------------------------------

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("investor_id", T.StringType()),
        T.StructField("due_month", T.DateType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("alert_type", T.StringType()),
    ]
)
ALERT_TABLE_SCHEMA = T.StructType(list(ALERT_SCHEMA.fields) + [T.StructField("bucket", T.IntegerType())])
ALERT_COLUMNS = ("investor_id", "due_month", "event_id", "alert_type", "bucket")


def alert_updates(events: DataFrame) -> DataFrame:
    """Per touched investor, the recomputed alert set as a stateful stream.

    The state of the streaming aggregate holds each investor's distinct events, of a
    resent id the earliest ingest counting.  They are ordered by due month, event time
    and id; run 1 of adjacent 'Missed' events is a first miss, run 3 the lapse.  A marker
    row with a NULL event id comes with every investor, so the sink replaces the
    investor's stored alerts even when none remain.
    """
    missed = F.coalesce(F.col("payment_status") == "Missed", F.lit(False)).alias("missed")
    seen = F.array_sort(F.collect_set(F.struct("event_id", "ingest_time", "due_month", "event_time", missed)))
    resent = lambda e, i: F.coalesce(F.get("seen", i - 1)["event_id"] == e["event_id"], F.lit(False))
    ordered = F.array_sort(
        F.transform(
            F.filter("seen", lambda e, i: ~resent(e, i)),
            lambda e: F.struct(*[e[c].alias(c) for c in ("due_month", "event_time", "event_id", "missed")]),
        )
    )
    before = lambda i, n: F.coalesce(F.get("history", i - n)["missed"], F.lit(False))

    def alert(e, i):
        kind = F.when(~before(i, 1), "first_miss").when(before(i, 2) & ~before(i, 3), "lapse")
        return F.struct(e["due_month"].alias("due_month"), e["event_id"].alias("event_id"), F.when(e["missed"], kind).alias("alert_type"))

    marker = F.struct(*[F.lit(None).cast(ALERT_SCHEMA[c].dataType).alias(c) for c in ("due_month", "event_id", "alert_type")])
    return (
        events.groupBy("investor_id")
        .agg(seen.alias("seen"))
        .select("investor_id", ordered.alias("history"))
        .select("investor_id", F.inline(F.concat(F.array(marker), F.transform("history", alert))))
        .filter(F.col("alert_type").isNotNull() | F.col("event_id").isNull())
    )


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("investor_id"), F.lit(buckets)).cast("int")


def merge_alerts(batch: DataFrame, table: str, buckets: int = 16) -> None:
    """Replaces the alerts of every investor in the batch; other investors' alerts are untouched.

    The alert table is partitioned by a hash bucket of the investor, so a batch
    rewrites only the buckets of the investors it carries.  Incoming rows win
    over stored ones whatever micro-batch those came from, so merging a
    micro-batch again changes nothing.  Marker rows stay in the table: they keep
    an investor's bucket in place when no alert is left in it.
    """
    incoming = batch.withColumn("bucket", _bucket(buckets)).withColumn("_incoming", F.lit(True))

    def reduce(rows: DataFrame) -> DataFrame:
        replaced = F.max("_incoming").over(Window.partitionBy("investor_id"))
        return rows.withColumn("_newest", replaced).filter(F.col("_incoming") == F.col("_newest")).withColumn("_incoming", F.lit(False))

    stored_schema = T.StructType(list(ALERT_TABLE_SCHEMA.fields) + [T.StructField("_incoming", T.BooleanType())])
    merge_partitions(incoming, table, "bucket", ("investor_id",), reduce, stored_schema, ALERT_COLUMNS + ("_incoming",))


def miss_alerts(events: DataFrame, table: str, checkpoint: str, trigger_once: bool = True) -> None:
    _run(
        alert_updates(events),
        lambda batch, _epoch: merge_alerts(batch, table),
        checkpoint,
        output_mode="update",
        trigger_once=trigger_once,
    )


def read_alerts(spark, table: str) -> DataFrame:
    if not _exists(spark, table):
        return spark.createDataFrame([], ALERT_SCHEMA)
    rows = spark.read.schema(ALERT_TABLE_SCHEMA).parquet(table).filter(F.col("event_id").isNotNull())
    return rows.select("investor_id", "due_month", "event_id", "alert_type")
