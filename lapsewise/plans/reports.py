"""End-to-end refreshes that save many result tables in one run.

Each refresh loads the clean panel once into a typed table bucketed by
investor, so every per-investor window or aggregate of the run reads it
without another shuffle, computes its tables from that one load and writes
them under a fresh folder of the shared checkpoint location.  The returned
DataFrame is the manifest: one row per saved table with its path and rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from lapsewise.operators import churn, cohorts, distributions, explore, lapses, ranking, streaks
from lapsewise.plans.analyses import SLICE_CATEGORIES, SLICE_COHORTS, SLICE_TIERS
from lapsewise.session import checkpoint_root, scratch_path
from lapsewise.sources.export import export_tables, publish_tables
from lapsewise.sources.feed import load_panel, read_feed
from lapsewise.sources.tables import latest_arrival, load_panel_table

#: The panel columns that ``dashboard_tables`` reads.
DASHBOARD_COLUMNS = (
    "investor_id",
    "scheme_code",
    "scheme_name",
    "sebi_category",
    "month_date",
    "tenure_months",
    "sip_amount",
    "payment_status",
    "city_tier",
    "discontinued",
    "discontinuation_date",
)


def sql_script_tables(panel: DataFrame) -> dict[str, DataFrame]:
    """The eight analyses of the project's SQL script."""
    return {
        "missed_streaks": streaks.missed_streaks(panel),
        "risk_rank_in_category": ranking.risk_rank_in_category(panel),
        "risk_quartiles": ranking.risk_quartiles(panel),
        "running_reliability": streaks.running_reliability(panel),
        "miss_outcomes": streaks.miss_outcomes(panel),
        "scheme_churn_rank": churn.scheme_churn_rank(panel),
        "lapse_tenure_deviation": ranking.lapse_tenure_deviation(panel),
        "cohort_retention": cohorts.cohort_retention(panel),
    }


def notebook_tables(panel: DataFrame) -> dict[str, DataFrame]:
    """The data behind each chart and table of the exploratory notebook."""
    retention = cohorts.cohort_retention(panel)
    return {
        "churn_by_category": churn.churn_by_category(panel),
        "lapse_tenure_histogram": distributions.lapse_tenure_histogram(panel),
        "lapse_tenure_density": distributions.lapse_tenure_density(panel),
        "lapse_tenure_summary": distributions.lapse_tenure_summary(panel),
        "churn_by_ticket_band": churn.churn_by_ticket_band(panel),
        "streak_length_histogram": distributions.streak_length_histogram(panel),
        "streak_length_summary": distributions.streak_length_summary(panel),
        "cohort_retention": retention,
        "cohort_series": cohorts.cohort_series(retention),
        "earliest_cohort_retention": cohorts.earliest_cohort_retention(retention),
    }


def dashboard_tables(panel: DataFrame) -> dict[str, DataFrame]:
    """Every table behind the two dashboard pages."""
    return {
        "churn_kpis": churn.churn_kpis(panel),
        "monthly_volume_trend": churn.monthly_volume_trend(panel),
        "churned_share_by_category": churn.churned_share_by_category(churn.churn_rate(panel, "sebi_category")),
        "churned_by_scheme": churn.churned_by_scheme(panel),
        "tenure_vs_ticket": churn.tenure_vs_ticket(panel),
        "cohort_retention_matrix": cohorts.cohort_retention_matrix(cohorts.cohort_retention(panel)),
        "investor_detail": churn.investor_detail(panel),
    }


def spreadsheet_tables(panel: DataFrame) -> dict[str, DataFrame]:
    """The spreadsheet phase: the at-risk flag, its summary and the three row-level pivots."""
    flagged = streaks.at_risk_flag(panel)
    return {
        "at_risk_flag": flagged,
        "at_risk_summary": streaks.at_risk_summary(flagged),
        "avg_tenure_by_category": churn.avg_tenure_by_category(panel),
        "row_churn_by_city_tier": churn.row_churn_by_city_tier(panel),
        "row_churn_by_ticket_band": churn.row_churn_by_ticket_band(panel),
        "row_churn_by_category": churn.row_churn_by_category(panel),
    }


def _refresh(spark: SparkSession, data_dir: str, name: str, build, fmt: str = "parquet") -> DataFrame:
    checkpoint_root(spark)
    root = scratch_path(spark, name)
    database = f"lapsewise_{uuid.uuid4().hex[:8]}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    panel = load_panel_table(latest_arrival(read_feed(spark, data_dir)), database=database, location=f"{root}/warehouse", buckets=buckets)
    manifest = export_tables(spark, build(panel), f"{root}/tables", fmt)
    spark.sql(f"DROP DATABASE {database} CASCADE")
    return manifest


def churn_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the panel table, runs the eight SQL-script analyses on it and keeps each result set."""
    return _refresh(spark, data_dir, "sql-report", sql_script_tables)


def eda_chart_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads the panel, computes the data behind each notebook chart and saves each table."""
    return _refresh(spark, data_dir, "chart-tables", notebook_tables)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refreshes the KPI cards, trend, category and scheme charts, scatter, cohort matrix and detail table."""
    return _refresh(spark, data_dir, "dashboard", dashboard_tables)


def refresh_slice(
    panel: DataFrame,
    database: str,
    folder: str,
    cohorts: Iterable | None = None,
    city_tiers: Iterable[str] | None = None,
    categories: Iterable[str] | None = None,
) -> DataFrame:
    """Publishes the dashboard's tables for chosen cohorts, tiers and categories as ``database.<table>``.

    An earlier refresh there is replaced, whatever its slice was.  All figures come from
    the slice's rows, but cohorts are those of the whole panel.  Only the columns that the
    tables need are taken from the panel, sliced and kept.  Returns the published
    investor detail table.
    """
    spark = panel.sparkSession
    path = scratch_path(spark, "dashboard-slice")
    explore.slice_panel(panel.select(*DASHBOARD_COLUMNS), cohorts, city_tiers, categories, keep_cohort=True).write.parquet(path)
    publish_tables(spark, dashboard_tables(spark.read.parquet(path)), database, folder)
    return spark.table(f"{database}.investor_detail")


def dashboard_slice_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the dashboard for the usual slicer choices in the database ``dashboard``."""
    return refresh_slice(load_panel(spark, data_dir), "dashboard", scratch_path(spark, "dashboard"), SLICE_COHORTS, SLICE_TIERS, SLICE_CATEGORIES)


def excel_pivot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refreshes the at-risk flag, its summary and the category, tier and band pivots."""
    return _refresh(spark, data_dir, "spreadsheet", spreadsheet_tables)


def export_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saves every chart's and query's result table as CSV files, replacing image exports."""

    def everything(panel: DataFrame) -> dict[str, DataFrame]:
        out = {}
        for build in (sql_script_tables, notebook_tables, dashboard_tables, spreadsheet_tables):
            out.update(build(panel))
        out["label_lapses"] = lapses.label_lapses(panel)
        return out

    return _refresh(spark, data_dir, "exports", everything, fmt="csv")
