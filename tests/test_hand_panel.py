"""The analyses on the hand panel, against results worked out without Spark."""

from __future__ import annotations

import datetime as dt

import pytest

from lapsewise.operators import checks, churn, cohorts, distributions, lapses, ranking, streaks
from lapsewise.sources.feed import clean_panel
from tests.hand_panel import hand_feed


@pytest.fixture(scope="module")
def panel(spark):
    return clean_panel(hand_feed(spark)).cache()


def d(m):
    return dt.date(2024, m, 1)


def test_panel_size(panel):
    assert panel.count() == 43


def test_missed_streaks(panel):
    got = {(r.investor_id, r.streak_group, r.consecutive_missed_count, r.streak_start, r.streak_end) for r in streaks.missed_streaks(panel).collect()}
    assert got == {("A", 1, 3, d(1), d(3)), ("B", 4, 3, d(4), d(6)), ("D", 2, 3, d(6), d(8)), ("G", 2, 3, d(3), d(5))}


def test_risk_rank(panel):
    got = {(r.investor_id, r.risk_rank_in_category) for r in ranking.risk_rank_in_category(panel).collect()}
    assert got == {("C", 1), ("B", 2), ("A", 3), ("D", 3), ("G", 1), ("F", 2), ("E", 3)}


def test_risk_quartiles(panel):
    got = [tuple(r) for r in ranking.risk_quartiles(panel).collect()]
    assert got == [(1, 2, 5.0, 1001.0, 50.0), (2, 2, 3.0, 1750.0, 100.0), (3, 2, 2.5, 3000.0, 50.0), (4, 1, 0.0, 3001.0, 0.0)]


def test_running_reliability_of_b(panel):
    got = [r.running_reliability_pct for r in streaks.running_reliability(panel).filter("investor_id = 'B'").orderBy("month_date").collect()]
    assert got == [100.0, 50.0, 66.67, 50.0, 40.0, 33.33]


def test_miss_outcomes(panel):
    got = {r.miss_outcome: (r.occurrence_count, r.pct_of_all_misses) for r in streaks.miss_outcomes(panel).collect()}
    assert got == {"Confirmed Streak Start": (4, 19.05), "Isolated / Recovered Miss": (17, 80.95)}


def test_scheme_churn_rank(panel):
    got = {(r.scheme_code, r.churn_rate_pct, r.churn_rank_in_category) for r in churn.scheme_churn_rank(panel).collect()}
    assert got == {("SCH1", 100.0, 1), ("SCH2", 50.0, 2), ("SCH5", 100.0, 1), ("SCH3", 0.0, 2), ("SCH4", 0.0, 2)}


def test_lapse_tenure_deviation(panel):
    got = {(r.investor_id, r.avg_category_lapse_tenure, r.deviation_from_category_avg) for r in ranking.lapse_tenure_deviation(panel).collect()}
    assert got == {("A", 5.33, -2.33), ("B", 5.33, 0.67), ("D", 5.33, 1.67), ("G", 4.0, 0.0)}


def test_cohort_retention(panel):
    rows = cohorts.cohort_retention(panel).orderBy("cohort_month", "tenure_months").collect()
    jan = [r.active_investors for r in rows if r.cohort_month == d(1)]
    feb = [r.active_investors for r in rows if r.cohort_month == d(2)]
    assert jan == [4, 4, 4, 3, 3, 3, 2, 2]
    assert feb == [3, 3, 3, 3, 2, 2, 2]


def test_churn_by_category(panel):
    got = {r.sebi_category: (r.discontinued_investors, r.total_investors, r.churn_rate_pct) for r in churn.churn_by_category(panel).collect()}
    assert got == {"Equity": (3, 4, 75.0), "Debt": (1, 3, 33.33)}


def test_lapse_tenure_histogram(panel):
    rows = distributions.lapse_tenure_histogram(panel).collect()
    assert len(rows) == 20
    assert {r.bin for r in rows if r.investor_count == 1} == {0, 5, 15, 19}


def test_lapse_tenure_density_at_three(panel):
    rows = distributions.lapse_tenure_density(panel).collect()
    assert len(rows) == 200
    assert rows[0].tenure == 3.0 and rows[0].density == pytest.approx(0.135570, abs=1e-6)


def test_lapse_tenure_summary(panel):
    r = distributions.lapse_tenure_summary(panel).first()
    assert (r["count"], r["mean"], r["min"], r["p25"], r["p50"], r["p75"], r["max"]) == (4, 5.0, 3.0, 3.75, 5.0, 6.25, 7.0)
    assert r["std"] == pytest.approx(1.825742, abs=1e-6)


def test_churn_by_ticket_band(panel):
    got = [(r.sip_band, r.discontinued_investors, r.total_investors, r.churn_rate_pct) for r in churn.churn_by_ticket_band(panel).collect()]
    assert got == [("Low (<=1000)", 3, 3, 100.0), ("Mid (1001-3000)", 1, 2, 50.0), ("High (>3000)", 0, 2, 0.0)]


def test_at_risk_summary(panel):
    r = streaks.at_risk_summary(streaks.at_risk_flag(panel)).first()
    assert (r.total_rows, r.at_risk_rows) == (43, 10)


def test_row_level_pivots(panel):
    assert {r.sebi_category: r.avg_tenure_months for r in churn.avg_tenure_by_category(panel).collect()} == {"Equity": 3.79, "Debt": 3.89}
    assert {r.city_tier: r.row_churn_pct for r in churn.row_churn_by_city_tier(panel).collect()} == {"Tier 1": 16.67, "Tier 2": 42.86, "Tier 3": 100.0}
    assert {r.sip_band: r.row_churn_pct for r in churn.row_churn_by_ticket_band(panel).collect()} == {
        "Low (<=1000)": 100.0,
        "Mid (1001-3000)": 46.67,
        "High (>3000)": 0.0,
    }
    assert {r.sebi_category: r.row_churn_pct for r in churn.row_churn_by_category(panel).collect()} == {"Equity": 66.67, "Debt": 21.05}


def test_churn_kpis(panel):
    assert tuple(churn.churn_kpis(panel).first()) == (7, 4, 3, 57.14)


def test_reconciliation(panel):
    r = checks.churn_reconciliation(panel, d(8)).first()
    assert (r.by_flag, r.by_streak, r.by_lookahead, r.by_cohort, r.consistent) == (4, 4, 4, 4, True)


def test_label_lapses_matches_given_flags(panel):
    got = {(r.investor_id, r.discontinued, r.discontinuation_date) for r in lapses.label_lapses(panel).collect()}
    want = {(r.investor_id, r.discontinued, r.discontinuation_date) for r in panel.collect()}
    assert got == want


def test_label_lapses_truncates_and_renumbers(spark):
    from tests.hand_panel import hand_rows
    from lapsewise.schema import FEED_SCHEMA

    # MMMPMMM with a skipped month after the first miss: the lapse is the third row.
    rows = [r for r in hand_rows() if r[0] == "A"]
    extra = [list(rows[-1]) for _ in range(4)]
    for i, (status, month) in enumerate([("Paid", 5), ("Missed", 6), ("Missed", 7), ("Missed", 8)]):
        extra[i][7], extra[i][4] = status, d(month)
    df = spark.createDataFrame([tuple(r) for r in rows] + [tuple(r) for r in extra], FEED_SCHEMA)
    out = lapses.label_lapses(clean_panel(df)).orderBy("month_date").collect()
    assert [r.tenure_months for r in out] == [1, 2, 3]
    assert {r.discontinuation_date for r in out} == {d(3)}
    untruncated = lapses.label_lapses(clean_panel(df), truncate=False).count()
    assert untruncated == 7


def test_run_numbers_of_b(panel):
    rows = {r.month_date.month: (r.prev_missed, r.streak_group) for r in streaks.streak_groups(panel).filter("investor_id = 'B'").collect()}
    assert rows == {1: (None, 1), 2: (0, 2), 3: (1, 3), 4: (0, 4), 5: (1, 4), 6: (1, 4)}


def test_checks_on_an_empty_feed(panel):
    from lapsewise.operators import checks

    total = checks.segment_totals_check(panel.limit(0)).first()
    assert (total.segment_total, total.total_investors, total.consistent) == (0, 0, True)
    assert checks.panel_profile(panel.limit(0)).first().total_rows == 0


def test_row_level_analysis_shuffles_twice(spark, odd):
    from lapsewise.operators import churn
    from lapsewise.sources.feed import load_panel

    plan = churn.row_churn_by_category(load_panel(spark, odd))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
