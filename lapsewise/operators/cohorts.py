"""Start-month cohorts and their retention curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.exprs import cohort_label, pct
from lapsewise.operators.common import INVESTOR, MONTH


def attach_cohort(panel: DataFrame) -> DataFrame:
    """Adds ``cohort_month``, the investor's earliest month, to every row.

    A window over the investor partition the panel already has replaces the
    many-to-one join back to a cohort table, so the panel is scanned once.  A
    slice of a panel that already names its investors' cohorts stays as it is.
    """
    if "cohort_month" in panel.columns:
        return panel
    return panel.withColumn("cohort_month", F.min(MONTH).over(Window.partitionBy(INVESTOR)))


def cohort_retention(panel: DataFrame) -> DataFrame:
    """Share of each start-month cohort that has a row at each tenure.

    Missed, lapse and post-lapse months all count as active; a tenure with no
    rows is absent rather than 0%.  One pass over the panel: distinct
    (investor, cohort, tenure) rows are formed on the panel's investor
    partitioning, each investor is marked once (at their smallest tenure), and
    a single aggregation by (cohort, tenure) yields both the active investors
    and the cohort's starters.  Cohort sizes are then a window over that small
    (cohort, tenure) table.  ``month_sequence`` numbers the cohort's tenures.
    """
    named = ["cohort_month"] if "cohort_month" in panel.columns else []
    rows = attach_cohort(panel.select(INVESTOR, MONTH, "tenure_months", *named))
    per_investor = rows.select(INVESTOR, "cohort_month", "tenure_months").distinct()
    first = F.col("tenure_months").eqNullSafe(F.min("tenure_months").over(Window.partitionBy(INVESTOR)))
    active = (
        per_investor.withColumn("_first", F.when(first, 1).otherwise(0))
        .groupBy("cohort_month", "tenure_months")
        .agg(F.count(F.lit(1)).alias("active_investors"), F.sum("_first").alias("_starters"))
    )
    cohort = Window.partitionBy("cohort_month")
    seq = cohort.orderBy("tenure_months")
    return (
        active.withColumn("total_cohort_investors", F.sum("_starters").over(cohort).cast("bigint"))
        .withColumn("retention_pct", pct(F.col("active_investors"), F.col("total_cohort_investors")))
        .withColumn("month_sequence", F.rank().over(seq).cast("int"))
        .select("cohort_month", "tenure_months", "active_investors", "total_cohort_investors", "retention_pct", "month_sequence")
    )


def earliest_cohort_retention(retention: DataFrame) -> DataFrame:
    """The retention rows of the earliest cohort.

    The minimum is a window over the retention table, which has one row for each
    cohort and tenure, so the panel is read once.
    """
    marked = retention.withColumn("_first", F.min("cohort_month").over(Window.partitionBy()))
    return marked.filter(F.col("cohort_month") == F.col("_first")).select(
        "tenure_months", "active_investors", "total_cohort_investors", "retention_pct"
    ).orderBy("tenure_months")


def cohort_retention_matrix(retention: DataFrame, checkpoints: tuple[int, ...] = (1, 12, 24, 36)) -> DataFrame:
    """Wide cohort-by-checkpoint table; a checkpoint the cohort never reaches stays NULL."""
    wide = retention.groupBy("cohort_month").pivot("tenure_months", list(checkpoints)).agg(F.first("retention_pct"))
    return wide.select("cohort_month", *[F.col(str(c)).cast("double").alias(f"month_{c}") for c in checkpoints]).orderBy(
        "cohort_month"
    )


def cohort_series(retention: DataFrame) -> DataFrame:
    """One labelled curve per cohort: its (tenure, retention) points in tenure order.

    Each list holds one point per tenure of the cohort, so its length is bounded
    by the number of months in the observation window.
    """
    points = F.sort_array(F.collect_list(F.struct(F.col("tenure_months"), F.col("retention_pct"))))
    return retention.groupBy("cohort_month").agg(points.alias("points")).select(
        "cohort_month", cohort_label("cohort_month").alias("cohort_label"), "points"
    )
