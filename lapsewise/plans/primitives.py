"""The building blocks of the analyses, each run on the clean panel of a data folder.

Each job applies one projection, filter, join, aggregate, window, sort or
scalar function with the arguments of its first use in the analyses, and
returns it next to the panel's keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewise.functions.exprs import (
    BAND_LABELS,
    MISSED,
    bool_to_int,
    change_flag,
    cohort_label,
    is_missed,
    parse_month_date,
    pct,
    round_ratio,
)
from lapsewise.operators import cohorts
from lapsewise.operators.common import INVESTOR, MONTH, investor_window, lapse_rows
from lapsewise.operators.ranking import global_positions, ntile_of_position
from lapsewise.operators.streaks import streak_groups as number_streaks
from lapsewise.session import checkpoint_root, scratch_path
from lapsewise.sources.csv_lines import read_panel_csv
from lapsewise.sources.feed import load_panel, read_feed


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_panel(spark, data_dir)


# Scans and sources ---------------------------------------------------------------------


def read_panel_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the clean panel as day-first CSV files and reads them back with the strict CSV reader."""
    checkpoint_root(spark)
    path = scratch_path(spark, "panel-csv")
    panel = _panel(spark, data_dir).drop("received_at")
    text = [F.date_format(c, "dd-MM-yyyy").alias(c) if c in ("month_date", "discontinuation_date") else F.col(c) for c in panel.columns]
    panel.select(*text).write.option("header", True).csv(path)
    return read_panel_csv(spark, path)


# Projections, filters and predicates ---------------------------------------------------


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lapse rows projected to investor, category and the tenure renamed as tenure at lapse."""
    return lapse_rows(_panel(spark, data_dir)).select(INVESTOR, "sebi_category", F.col("tenure_months").alias("tenure_at_lapse"))


def payment_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _panel(spark, data_dir).select(INVESTOR, MONTH, is_missed().alias("is_missed"))


def missed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _panel(spark, data_dir).filter(F.col("payment_status") == MISSED)


def lapse_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lapse_rows(_panel(spark, data_dir))


def having_min_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Investors with three or more missed rows: a filter after an aggregate."""
    missed = _panel(spark, data_dir).filter(F.col("payment_status") == MISSED)
    return missed.groupBy(INVESTOR).agg(F.count(F.lit(1)).alias("missed_rows")).filter(F.col("missed_rows") >= 3)


def filter_to_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows of the earliest cohort: rows whose cohort equals a global minimum.

    The earliest cohort starts in the feed's earliest month, so one column of the feed
    gives the minimum and the panel is built once.
    """
    first = read_feed(spark, data_dir).agg(F.min(MONTH)).scalar()
    with_cohort = cohorts.attach_cohort(_panel(spark, data_dir)).filter(F.col("cohort_month") == first)
    return with_cohort.select("cohort_month", INVESTOR, MONTH, "tenure_months")


def chained_ctes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active investors of each cohort by tenure, as SQL steps that read the panel once.

    Each investor becomes one row with the start month and all tenures.  A tenure
    of -1 is added that everybody has, so the count at -1 is the cohort's size.
    """
    return spark.sql(
        """
        WITH histories AS (
          SELECT min(month_date) AS cohort_month, array_append(collect_set(tenure_months), -1) AS tenures
          FROM {panel} GROUP BY investor_id
        ),
        points AS (SELECT cohort_month, explode(tenures) AS tenure_months FROM histories),
        counts AS (SELECT cohort_month, tenure_months, count(*) AS investors FROM points GROUP BY ALL),
        sized AS (SELECT *, max(CASE WHEN tenure_months = -1 THEN investors END) OVER (PARTITION BY cohort_month) AS everybody FROM counts)
        SELECT cohort_month, tenure_months, investors AS active_investors, everybody AS total_cohort_investors
        FROM sized WHERE tenure_months >= 0
        """,
        panel=_panel(spark, data_dir),
    )


# Joins ----------------------------------------------------------------------------------


def attach_cohort_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active investors per (cohort, tenure) joined to their cohort's size.

    There is one size for each start month, so the sizes are broadcast.
    """
    lives = cohorts.attach_cohort(_panel(spark, data_dir)).select(INVESTOR, "cohort_month", "tenure_months").distinct()
    active = lives.groupBy("cohort_month", "tenure_months").agg(F.count(F.lit(1)).alias("active_investors"))
    sizes = lives.groupBy("cohort_month", INVESTOR).agg(F.lit(1).alias("one")).groupBy("cohort_month").agg(F.count("one").alias("total_cohort_investors"))
    return active.join(F.broadcast(sizes), "cohort_month")


# Aggregations -----------------------------------------------------------------------------


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _panel(spark, data_dir).groupBy("sebi_category").agg(F.count(F.lit(1)).alias("rows"))


def conditional_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return _panel(spark, data_dir).groupBy(INVESTOR, "sebi_category").agg(
        F.count_if(F.col("payment_status") == MISSED).alias("total_missed")
    )


def collapse_to_investor(spark: SparkSession, data_dir: str) -> DataFrame:
    return _panel(spark, data_dir).groupBy(INVESTOR, "sebi_category").agg(F.max("discontinued").alias("discontinued"))


def group_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return _panel(spark, data_dir).groupBy(INVESTOR).agg(F.min(MONTH).alias("first_month"), F.max(MONTH).alias("last_month"))


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly amount per category over rows, rounded exactly to 2 decimals."""
    return _panel(spark, data_dir).groupBy("sebi_category").agg(
        round_ratio(F.sum("sip_amount"), F.count("sip_amount"), 2, wide=True).alias("avg_sip_amount")
    )


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct investors per scheme, as two aggregation levels."""
    pairs = _panel(spark, data_dir).select("scheme_code", INVESTOR).distinct()
    return pairs.groupBy("scheme_code").agg(F.count(F.lit(1)).alias("investors"))


def conditional_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct lapsed investors per scheme."""
    flagged = _panel(spark, data_dir).groupBy("scheme_code", INVESTOR).agg(F.max(F.col("discontinued") == 1).alias("f"))
    return flagged.groupBy("scheme_code").agg(F.count_if(F.col("f")).alias("discontinued_investors"))


def named_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, the non-null count and the sum of investor flags in one pass."""
    flags = _panel(spark, data_dir).groupBy(INVESTOR, "sebi_category").agg(F.max("discontinued").alias("flag"))
    return flags.groupBy("sebi_category").agg(F.count("flag").alias("total_investors"), F.sum("flag").cast("bigint").alias("discontinued_investors"))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return lapse_rows(_panel(spark, data_dir)).select(INVESTOR, "sebi_category", "tenure_months").distinct()


# Windows -------------------------------------------------------------------------------------


def previous_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    flags = _panel(spark, data_dir).select(INVESTOR, MONTH, is_missed().alias("is_missed"))
    return flags.withColumn("prev_missed", F.lag("is_missed", 1).over(investor_window()))


def streak_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return number_streaks(_panel(spark, data_dir)).select(INVESTOR, MONTH, "is_missed", "prev_missed", "streak_group")


def global_ntile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk tile of every (investor, amount) summary, numbered without a global window."""
    panel = _panel(spark, data_dir)
    summary = panel.groupBy(INVESTOR, "sip_amount").agg(F.count_if(F.col("payment_status") == MISSED).alias("total_missed"))
    order = [F.col("total_missed").desc(), F.col(INVESTOR).asc(), F.col("sip_amount").asc_nulls_first()]
    positioned = global_positions(summary, order)
    return positioned.select(
        INVESTOR, "sip_amount", "total_missed", ntile_of_position(F.col("_position"), F.col("_total"), 4).alias("risk_quartile")
    )


def next_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    w = investor_window()
    return _panel(spark, data_dir).select(
        INVESTOR,
        MONTH,
        "payment_status",
        F.lead("payment_status", 1).over(w).alias("next_status"),
        F.lead("payment_status", 2).over(w).alias("status_after_next"),
    )


# Sorts ----------------------------------------------------------------------------------------


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole panel in investor and month order; Spark range-partitions the sort."""
    return _panel(spark, data_dir).orderBy(F.asc(INVESTOR), F.desc(MONTH))


def sort_by_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level churn per ticket band, sorted in the bands' label order (NULL band last)."""
    from lapsewise.operators.churn import row_churn_by_ticket_band

    rates = row_churn_by_ticket_band(_panel(spark, data_dir))
    position = F.array_position(F.array(*[F.lit(x) for x in BAND_LABELS]), F.col("sip_band"))
    return rates.orderBy(F.when(F.col("sip_band").isNull(), F.lit(99)).otherwise(position))


# Scalar functions -------------------------------------------------------------------------------


def round_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per investor, missed rows per row, rounded exactly to 2 decimals."""
    per = _panel(spark, data_dir).groupBy(INVESTOR).agg(
        F.count_if(F.col("payment_status") == MISSED).alias("missed"), F.count(F.lit(1)).alias("rows")
    )
    return per.select(INVESTOR, round_ratio(F.col("missed"), F.col("rows"), 2).alias("miss_ratio"))


def pct_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per investor, paid rows as a percentage of all rows."""
    per = _panel(spark, data_dir).groupBy(INVESTOR).agg(
        F.count_if(F.col("payment_status") == "Paid").alias("paid"), F.count(F.lit(1)).alias("rows")
    )
    return per.select(INVESTOR, pct(F.col("paid"), F.col("rows")).alias("paid_pct"))


def change_flag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    flags = _panel(spark, data_dir).select(INVESTOR, MONTH, is_missed().alias("is_missed"))
    prev = F.lag("is_missed", 1).over(investor_window())
    return flags.withColumn("changed", change_flag(F.col("is_missed"), prev))


def bool_to_int_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a row is the investor's lapse row, as 0/1 (a NULL comparison gives 0)."""
    panel = _panel(spark, data_dir)
    return panel.select(INVESTOR, MONTH, bool_to_int((F.col("discontinued") == 1) & (F.col(MONTH) == F.col("discontinuation_date"))).alias("is_lapse_row"))


def parse_month_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month written day-first without zero padding, then parsed back."""
    panel = _panel(spark, data_dir)
    text = F.date_format(MONTH, "d-M-yyyy")
    return panel.select(INVESTOR, MONTH, text.alias("month_text"), parse_month_date(text).alias("parsed"))


def cohort_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    per = _panel(spark, data_dir).groupBy(INVESTOR).agg(F.min(MONTH).alias("cohort_month"))
    return per.select(INVESTOR, "cohort_month", cohort_label("cohort_month").alias("cohort_label"))


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of all panel rows: a window over the per-category counts."""
    counts = _panel(spark, data_dir).groupBy("sebi_category").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("sebi_category", "rows", pct(F.col("rows"), F.sum("rows").over(Window.partitionBy())).alias("pct_of_rows"))
