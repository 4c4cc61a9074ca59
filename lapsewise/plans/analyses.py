"""Batch analyses over the tables in a data folder, one job per analysis.

Every job reads the raw tables (``sip_payments`` and, where needed,
``schemes``, ``investors`` or ``payment_events``) from ``data_dir``, builds
the clean panel and returns the analysis as a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lapsewise.operators import checks, churn, cohorts, distributions, explore, lapses, profiles, ranking, streaks
from lapsewise.operators.common import lapse_rows
from lapsewise.sources.feed import load_panel, read_feed, read_table
from pyspark.sql import functions as F

# The observation window of the registrar feed ends with this instalment month.
WINDOW_END = dt.date(2026, 6, 1)
# Dashboard slicer choices used by the slice job.
SLICE_COHORTS = (dt.date(2023, 7, 1), dt.date(2023, 8, 1), dt.date(2023, 9, 1))
SLICE_TIERS = ("Tier 1", "Tier 2")
SLICE_CATEGORIES = ("Small Cap", "Mid Cap", "Flexi Cap")


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_panel(spark, data_dir)


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return lapses.label_lapses(_panel(spark, data_dir))


# Streaks and miss signals -------------------------------------------------


def missed_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaks.missed_streaks(_panel(spark, data_dir)).orderBy(F.desc("consecutive_missed_count"), "investor_id", "streak_group")


def label_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaks.label_misses(_panel(spark, data_dir))


def miss_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaks.miss_outcomes(_panel(spark, data_dir))


def running_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaks.running_reliability(_panel(spark, data_dir))


def at_risk_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaks.at_risk_flag(_panel(spark, data_dir))


def at_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaks.at_risk_summary(streaks.at_risk_flag(_panel(spark, data_dir)))


def investor_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaks.investor_risk_profile(_panel(spark, data_dir))


def early_warning_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaks.early_warning_watchlist(_panel(spark, data_dir))


def recovery_after_miss_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaks.recovery_after_miss_run(_panel(spark, data_dir))


def amount_at_risk_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaks.amount_at_risk_by_month(_panel(spark, data_dir))


def miss_state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaks.miss_state_transitions(_labelled(spark, data_dir))


def lapse_absorption_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaks.lapse_absorption_probability(streaks.miss_state_transitions(_labelled(spark, data_dir)))


def first_miss_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaks.first_miss_conversion(_labelled(spark, data_dir))


def label_lapses(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labelled(spark, data_dir)


def lapse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return lapse_rows(_panel(spark, data_dir)).select(
        "investor_id",
        "scheme_code",
        "sebi_category",
        F.col("month_date").alias("lapse_month"),
        F.col("tenure_months").alias("tenure_at_lapse"),
    )


# Churn rates ---------------------------------------------------------------


def churn_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_by_category(_panel(spark, data_dir))


def churn_by_city_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_by_city_tier(_panel(spark, data_dir))


def churn_by_ticket_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_by_ticket_band(_panel(spark, data_dir))


def with_ticket_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.with_ticket_band(_panel(spark, data_dir)).select("investor_id", "month_date", "sip_amount", "sip_band")


def row_churn_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.row_churn_by_category(_panel(spark, data_dir))


def row_churn_by_city_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.row_churn_by_city_tier(_panel(spark, data_dir))


def row_churn_by_ticket_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.row_churn_by_ticket_band(_panel(spark, data_dir))


def avg_tenure_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.avg_tenure_by_category(_panel(spark, data_dir))


def churn_rate_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_rate_bias(_panel(spark, data_dir))


def churn_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_kpis(_panel(spark, data_dir))


def churned_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churned_share_by_category(churn.churn_rate(_panel(spark, data_dir), "sebi_category"))


def churned_by_scheme(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churned_by_scheme(_panel(spark, data_dir))


def scheme_churn_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.scheme_churn_rank(_panel(spark, data_dir)).orderBy("sebi_category", "churn_rank_in_category", "scheme_code")


def monthly_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.monthly_volume_trend(_panel(spark, data_dir))


def monthly_collection_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.monthly_collection_efficiency(_panel(spark, data_dir)).orderBy("month_date")


def scheme_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.scheme_scorecard(_panel(spark, data_dir), read_table(spark, data_dir, "schemes")).orderBy("scheme_code")


def churn_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_by_occupation(_panel(spark, data_dir))


def scheme_switch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.scheme_switch_report(_panel(spark, data_dir)).orderBy("investor_id", "month_date")


def lapse_reactivation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.lapse_reactivation_report(_panel(spark, data_dir)).orderBy(F.desc("paid_after_lapse"), "investor_id")


def event_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_table(spark, data_dir, "payment_events")
    return checks.event_failure_reasons(events).orderBy("due_month", F.desc("missed_debits"), F.asc_nulls_last("failure_reason"))


def investor_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.investor_detail(_panel(spark, data_dir))


def tenure_vs_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.tenure_vs_ticket(_panel(spark, data_dir))


def churn_by_segment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_by_segment_rollup(_panel(spark, data_dir))


# Ranks and tiles -------------------------------------------------------------


def risk_rank_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.risk_rank_in_category(_panel(spark, data_dir))


def risk_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.risk_quartiles(_panel(spark, data_dir))


def lapse_tenure_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.lapse_tenure_deviation(_panel(spark, data_dir))


# Cohorts -------------------------------------------------------------------------


def attach_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.attach_cohort(_panel(spark, data_dir)).select("investor_id", "month_date", "tenure_months", "cohort_month")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_retention(_panel(spark, data_dir)).orderBy("cohort_month", "tenure_months")


def earliest_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.earliest_cohort_retention(cohorts.cohort_retention(_panel(spark, data_dir)))


def cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_retention_matrix(cohorts.cohort_retention(_panel(spark, data_dir)))


def cohort_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_series(cohorts.cohort_retention(_panel(spark, data_dir)))


def tenure_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    from lapsewise.operators.survival import tenure_survival_curve as curve

    return curve(_labelled(spark, data_dir))


def monthly_lapse_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    from lapsewise.operators.survival import monthly_lapse_rate as rate

    return rate(_labelled(spark, data_dir))


# Distributions ------------------------------------------------------------------


def lapse_tenure_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.lapse_tenure_histogram(_panel(spark, data_dir))


def lapse_tenure_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.lapse_tenure_density(_panel(spark, data_dir))


def lapse_tenure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.lapse_tenure_summary(_panel(spark, data_dir))


def streak_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.streak_length_histogram(_panel(spark, data_dir))


def streak_length_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.streak_length_summary(_panel(spark, data_dir))


# Checks and reconciliations -----------------------------------------------------------


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.panel_profile(read_feed(spark, data_dir))


def churn_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.churn_reconciliation(_panel(spark, data_dir), WINDOW_END)


def segment_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.segment_totals_check(_panel(spark, data_dir))


def duplicate_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.duplicate_month_report(read_feed(spark, data_dir))


def month_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.month_gap_report(_panel(spark, data_dir))


def status_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.status_value_audit(read_feed(spark, data_dir))


def feed_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.feed_latency_report(read_feed(spark, data_dir))


def flag_vs_rule_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.flag_vs_rule_mismatch(_panel(spark, data_dir))


def scheme_master_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.scheme_master_mismatch(_panel(spark, data_dir), read_table(spark, data_dir, "schemes"))


def amount_change_investors(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.amount_change_investors(_panel(spark, data_dir))


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.correction_impact(read_feed(spark, data_dir))


def event_panel_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.event_panel_reconciliation(read_table(spark, data_dir, "payment_events"), _panel(spark, data_dir))


def profile_vs_panel_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    history = profiles.investor_profile_history(read_table(spark, data_dir, "investors"))
    return checks.profile_vs_panel_mismatch(_panel(spark, data_dir), history)


# Exploration ------------------------------------------------------------------------


def slice_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.slice_panel(_panel(spark, data_dir), SLICE_COHORTS, SLICE_TIERS, SLICE_CATEGORIES)


def preview_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.preview_panel(_panel(spark, data_dir))


def stratified_investor_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.stratified_investor_sample(_panel(spark, data_dir))


def approx_investors_by_scheme(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.approx_investors_by_scheme(read_feed(spark, data_dir))


def approx_lapse_tenure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.approx_lapse_tenure_quantiles(_panel(spark, data_dir))


def approx_ticket_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.approx_ticket_size_quantiles(_panel(spark, data_dir))


# Investor dimension --------------------------------------------------------------------


# Risk scoring --------------------------------------------------------------------------

SCORE_CUTOFF = dt.date(2025, 6, 1)
SCORE_HORIZON_END = dt.date(2025, 12, 1)


def churn_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains on investors not held out, scores every active investor at the cutoff, writes the scores.

    The held-out area under the ROC curve is written next to the scores as a
    one-row metrics table.
    """
    from lapsewise.operators import scoring
    from lapsewise.session import checkpoint_root, scratch_path

    checkpoint_root(spark)
    data = scoring.risk_dataset(_panel(spark, data_dir), SCORE_CUTOFF, SCORE_HORIZON_END).checkpoint()
    model = scoring.fit_risk_model(data, "boosted")
    scored = scoring.score(model, data)
    root = scratch_path(spark, "risk-scores")
    scored.select("investor_id", "risk_score", "held_out").write.mode("overwrite").parquet(f"{root}/scores")
    auc = scoring.held_out_auc(spark.read.parquet(f"{root}/scores").join(data.select("investor_id", "label"), "investor_id"))
    spark.createDataFrame([(auc,)], "held_out_auc double").write.mode("overwrite").parquet(f"{root}/metrics")
    return spark.read.parquet(f"{root}/scores")


def churn_driver_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized logistic weights of tenure, ticket size, category, tier and miss patterns on lapse risk."""
    from lapsewise.operators import scoring

    from lapsewise.session import checkpoint_root

    checkpoint_root(spark)
    data = scoring.risk_dataset(_panel(spark, data_dir), SCORE_CUTOFF, SCORE_HORIZON_END).checkpoint()
    model = scoring.fit_risk_model(data, "logistic")
    return scoring.driver_weights(model, data)
