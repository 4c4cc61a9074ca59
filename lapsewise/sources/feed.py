"""The raw registrar feed and the clean investor-month panel built from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.functions.exprs import normalize_status, normalize_tier, trim_ws
from lapsewise.schema import FEED_COLUMNS, TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads ``{data_dir}/{name}.parquet`` with the table's explicit schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed ``sip_payments`` exactly as delivered."""
    return read_table(spark, data_dir, "sip_payments")


def normalized_feed_columns(feed: DataFrame) -> list[Column]:
    """The feed's columns with status, tier and text cleaned as the panel wants."""
    cleaned = {
        "scheme_name": trim_ws("scheme_name"),
        "payment_status": normalize_status("payment_status"),
        "city_tier": normalize_tier("city_tier"),
        "occupation_type": trim_ws("occupation_type"),
    }
    return [cleaned.get(c, F.col(c)).alias(c) for c in FEED_COLUMNS]


def latest_deliveries(feed: DataFrame) -> DataFrame:
    """For every (investor_id, month_date), the raw row with the latest ``received_at``.

    This is an aggregate, not a window: each task first combines its own rows
    of a key (partial aggregation), so identical re-deliveries and repeated
    corrections collapse before the shuffle and a hot group of copies never
    reaches one task whole.  Every column is taken with its own ``max_by`` on
    the arrival stamp, so a job that needs few columns reads and shuffles only
    those.  Rows equal in investor, month and arrival stamp are identical
    copies, so the columns picked this way always come from one delivery.
    """
    keys = ("investor_id", "month_date")
    picked = {c: F.max_by(c, "received_at").alias(c) for c in FEED_COLUMNS if c not in keys}
    picked["received_at"] = F.max("received_at").alias("received_at")
    latest = feed.groupBy(*keys).agg(*[picked[c] for c in FEED_COLUMNS if c not in keys])
    return latest.select(*FEED_COLUMNS)


def clean_panel(feed: DataFrame) -> DataFrame:
    """Builds the clean panel from the raw feed.

    Identical re-deliveries collapse, and for every (investor_id, month_date)
    only the row with the latest ``received_at`` survives, so corrections win.
    Statuses become 'Paid', 'Missed' or NULL, tiers 'Tier 1'..'Tier 3' or NULL,
    and scheme names and occupations lose surrounding white space.  Everything
    else, the registrar's lapse flag and rows after a lapse included, is kept.

    After the selection an investor has at most one row per month, so no
    investor's group can outgrow the number of months.  The panel stays
    partitioned by (investor, month); a per-investor window or aggregate brings
    its own exchange, and other analyses need none.
    """
    latest = latest_deliveries(feed)
    return latest.select(*normalized_feed_columns(latest))


def load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean panel of the feed stored under ``data_dir``."""
    return clean_panel(read_feed(spark, data_dir))
