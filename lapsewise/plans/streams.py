"""Streaming and incremental jobs run to completion over the tables in a data folder.

Each job starts its stream with an ``availableNow`` trigger, so it processes
everything present and stops; its checkpoint and output table live under a
fresh folder of the shared checkpoint location.  The returned DataFrame is
the output table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.schema import EVENTS_SCHEMA, FEED_COLUMNS, FEED_SCHEMA
from lapsewise.session import checkpoint_root, scratch_path
from lapsewise.sources.feed import read_feed
from lapsewise.sources.tables import read_partitioned
from lapsewise.streaming import events as ev
from lapsewise.streaming import feed as fd
from lapsewise.streaming.sources import stream_parquet, table_glob


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_parquet(spark, table_glob(data_dir, "payment_events"), EVENTS_SCHEMA)


def streaming_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    root = scratch_path(spark, "event-dedup")
    ev.dedup_events(_events(spark, data_dir), f"{root}/events", f"{root}/checkpoint")
    return ev.read_unique_events(spark, f"{root}/events")


def streaming_monthly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    root = scratch_path(spark, "status-counts")
    ev.monthly_status_counts(_events(spark, data_dir), f"{root}/counts", f"{root}/checkpoint")
    return ev.read_counts(spark, f"{root}/counts")


def streaming_miss_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    root = scratch_path(spark, "miss-alerts")
    ev.miss_alerts(_events(spark, data_dir), f"{root}/alerts", f"{root}/checkpoint")
    return ev.read_alerts(spark, f"{root}/alerts")


def streaming_panel_append(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    root = scratch_path(spark, "panel-append")
    stream = stream_parquet(spark, table_glob(data_dir, "sip_payments"), FEED_SCHEMA)
    fd.panel_append(stream, f"{root}/panel", f"{root}/checkpoint")
    return read_partitioned(spark, f"{root}/panel", FEED_SCHEMA, FEED_COLUMNS)


def incremental_lapse_labeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly runs over the feed's months, first to last, then the labelled rows read back."""
    checkpoint_root(spark)
    feed = read_feed(spark, data_dir)
    first, last = feed.agg(F.min("month_date"), F.max("month_date")).first()
    root = scratch_path(spark, "incremental-lapses")
    if first is None:
        return spark.createDataFrame([], fd.PANEL_SCHEMA)
    return fd.incremental_lapse_labeling(feed, root, first, last)
