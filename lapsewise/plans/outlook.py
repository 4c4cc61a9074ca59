"""Jobs on returns, restated reports, tests between segments, and what is to come.

Each takes ``(spark, data_dir)`` and reads the tables it needs from that folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.operators import forecast, outreach, profiles, restatement, returns, scoring, survival
from lapsewise.operators.lapses import label_lapses
from lapsewise.sources.feed import load_panel, read_feed, read_table

#: Past dates at which the risk score is tried out.
BACKTEST_CUTOFFS = (dt.date(2024, 12, 1), dt.date(2025, 3, 1), dt.date(2025, 6, 1), dt.date(2025, 9, 1), dt.date(2025, 12, 1))


def plan_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each investor has paid in, what it is worth now, and the yearly return."""
    return returns.plan_returns(load_panel(spark, data_dir))


def scheme_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scheme's churn, fee and growth against its category peers."""
    return returns.scheme_review(load_panel(spark, data_dir), read_table(spark, data_dir, "schemes"))


def lapse_restatement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lapse counts as reported at each month's end, and as known after late and corrected rows."""
    return restatement.lapse_restatement_report(read_feed(spark, data_dir))


def segment_survival_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether segments differ in how soon plans lapse, or only by chance."""
    return survival.segment_survival_test(label_lapses(load_panel(spark, data_dir)))


def risk_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk score against the missed-payment count at five past dates."""
    return scoring.risk_score_backtest(load_panel(spark, data_dir), BACKTEST_CUTOFFS)


def inflow_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected plans and collections per category for the next twelve months."""
    # The clean panel keeps every month of the feed, so the feed's one column is enough.
    end = read_feed(spark, data_dir).agg(F.max("month_date")).scalar()
    return forecast.inflow_forecast(label_lapses(load_panel(spark, data_dir)), end)


def acquisition_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of the investors registered in each month."""
    return profiles.acquisition_funnel(profiles.current_investor_profile(read_table(spark, data_dir, "investors")), load_panel(spark, data_dir))


def outreach_trigger_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four moments for contacting investors: contacts needed, lapses reached and notice given."""
    return outreach.outreach_trigger_comparison(label_lapses(load_panel(spark, data_dir)))


def retention_priority_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running plans by the instalments that a lapse is expected to cost in the coming year."""
    end = read_feed(spark, data_dir).agg(F.max("month_date")).scalar()
    return outreach.retention_priority_list(label_lapses(load_panel(spark, data_dir)), end)


def technical_lapse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lapses owed to debits that failed for technical reasons, so that the plans can be repaired."""
    return outreach.technical_lapse_report(load_panel(spark, data_dir), read_table(spark, data_dir, "payment_events"))


def scheme_asset_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scheme's assets per month, and how much of them lapsed investors hold."""
    return returns.scheme_asset_ledger(load_panel(spark, data_dir))


def step_up_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether investors who raise their monthly amount lapse less in the next year than similar ones."""
    end = read_feed(spark, data_dir).agg(F.max("month_date")).scalar()
    return outreach.step_up_effect(label_lapses(load_panel(spark, data_dir)), end)
