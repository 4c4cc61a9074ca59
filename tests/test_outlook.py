"""Returns, restated reports, segment tests and forecasts against plain loops over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from lapsewise.functions.exprs import BAND_LABELS
from lapsewise.operators import returns, scoring, survival
from lapsewise.operators.lapses import label_lapses
from lapsewise.plans import outlook
from lapsewise.schema import FEED_SCHEMA
from lapsewise.sources.feed import load_panel, read_feed, read_table
from pyspark.sql import Observation
from pyspark.sql import functions as F
from tests.compare_rows import rows_match
from tests.panel_loops import histories, miss_runs


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def panel(spark, folder):
    return load_panel(spark, folder).collect()


def same(got, want):
    ok, difference = rows_match(got, want)
    assert ok, difference


def priced(panel) -> dict[str, dict[dt.date, float]]:
    found = defaultdict(lambda: defaultdict(list))
    for r in panel:
        if r.nav_value is not None and 0 < r.nav_value < math.inf:
            found[r.scheme_code][r.month_date].append(r.nav_value)
    return {s: {m: sum(v) / len(v) for m, v in months.items()} for s, months in found.items()}


def rate(flows: list[tuple[float, float]], worth: float) -> float | None:
    """Per cent a year, by halving 1 + r between almost nothing and a huge growth."""
    value = lambda x: sum(a * x**t for a, t in flows)
    low, high = 1e-300, 1e30
    if all(t == 0 for _, t in flows) or value(0) >= worth:
        return None
    for _ in range(3000):
        middle = math.sqrt(low * high)
        low, high = (middle, high) if value(middle) < worth else (low, middle)
    return 100 * (low - 1)


def test_plan_returns(spark, folder, panel):
    prices, end = priced(panel), max(r.month_date for r in panel)
    want = []
    for investor, rows in histories(panel).items():
        bought = [r for r in rows if r.payment_status == "Paid" and (r.sip_amount or 0) > 0 and r.month_date in prices.get(r.scheme_code, {})]
        if bought:
            worth = sum(r.sip_amount / prices[r.scheme_code][r.month_date] * prices[r.scheme_code][max(prices[r.scheme_code])] for r in bought)
            flows = [(r.sip_amount, (end - r.month_date).days / 365) for r in bought]
            flags = [r.discontinued for r in rows if r.discontinued is not None]
            want.append((investor, sum(r.sip_amount for r in bought), worth, rate(flows, worth), max(flags, default=None)))
    same(outlook.plan_returns(spark, folder).collect(), want)


def test_returns_worked_out_by_hand(spark):
    cases = [
        ([(100.0, 1.0)], 110.0, 10.0),
        ([(100.0, 2.0)], 121.0, 10.0),
        ([(100.0, 1.0), (50.0, 0.0)], 150.0, 0.0),
        ([(100.0, 1.0), (50.0, 0.0)], 60.0, -90.0),
        ([(100.0, 1.0), (50.0, 0.0)], 50.0, None),  # only a total loss would do
        ([(100.0, 0.0)], 100.0, None),  # any rate would do
        ([(100.0, 0.0)], 90.0, None),
        ([(100.0, 2.0), (100.0, 1.0)], 100 * 1.21 + 110, 10.0),
    ]
    rows = spark.createDataFrame([(i, f, w) for i, (f, w, _) in enumerate(cases)], "i int, flows array<struct<amount: double, years: double>>, worth double")
    got = dict(rows.select("i", 100 * returns.yearly_return(F.col("flows"), F.col("worth"))).collect())
    assert [got[i] for i in range(len(cases))] == [None if r is None else pytest.approx(r, abs=1e-9) for *_, r in cases]


def test_scheme_review(spark, folder, panel):
    prices, holders = priced(panel), defaultdict(dict)
    for r in panel:
        holders[r.scheme_code][r.investor_id] = holders[r.scheme_code].get(r.investor_id, False) or r.discontinued == 1
    found = {}
    for s in read_table(spark, folder, "schemes").collect():
        if s.scheme_code in holders:
            people, own = holders[s.scheme_code], prices.get(s.scheme_code, {})
            growth = None
            if len(own) > 1:
                a, b = min(own), max(own)
                growth = 100 * ((own[b] / own[a]) ** (12 / (12 * (b.year - a.year) + b.month - a.month)) - 1)
            found[s.scheme_code] = (s.sebi_category, len(people), 100 * sum(people.values()) / len(people), s.expense_ratio_pct, growth)
    want = []
    for code, own in found.items():
        peers = [f for c, f in found.items() if c != code and f[0] == own[0]]
        values = [[p[i] for p in peers if p[i] is not None] for i in (2, 3, 4)]
        want.append((code, *own, *[sum(v) / len(v) if v else None for v in values]))
    same(outlook.scheme_review(spark, folder).collect(), want)


def lapses(rows) -> dict[str, dt.date]:
    """The lapse month of each investor that has one, from (investor, month, status missed)."""
    people, out = defaultdict(list), {}
    for investor, month, missed in sorted(rows):
        people[investor].append((month, missed))
    for investor, months in people.items():
        ends = [months[i][0] for i in range(2, len(months)) if all(m for _, m in months[i - 2 : i + 1])]
        if ends:
            out[investor] = ends[0]
    return out


def test_lapse_restatement(spark, folder):
    feed = sorted(read_feed(spark, folder).select("investor_id", "month_date", "received_at", "payment_status").collect(), key=lambda r: r.received_at)
    missed = lambda status: (status or "").strip(" \t\n\v\f\r\xa0").lower() == "missed"
    view = lambda before: lapses((i, m, x) for (i, m), x in {(r[0], r[1]): missed(r[3]) for r in feed if before is None or r[2] < before}.items())
    final = view(None)
    month, last, want = min(r[1] for r in feed), max(r[1] for r in feed), []
    while month <= last:
        following = scoring.add_months(month, 1)
        reported = {i for i, m in view(dt.datetime(following.year, following.month, 1)).items() if m == month}
        true = {i for i, m in final.items() if m == month}
        want.append((month, len(reported), len(true), len(reported - true), len(true - reported)))
        month = following
    got = outlook.lapse_restatement_report(spark, folder).collect()
    same(got, want)
    assert sum(r.added_lapses for r in got) > 0 and sum(r.withdrawn_lapses for r in got) > 0


def test_chi_square_tail_at_tabled_values():
    for x, degrees, chance in ((3.841, 1, 0.05), (5.991, 2, 0.05), (7.815, 3, 0.05), (9.488, 4, 0.05), (23.209, 10, 0.01), (0.0, 3, 1.0)):
        assert survival.chi_square_tail(x, degrees) == pytest.approx(chance, abs=2e-5)


def test_segment_survival(spark, folder):
    people = []
    for rows in histories(label_lapses(load_panel(spark, folder)).collect()).values():
        first = rows[0]
        amount = first.sip_amount
        band = None if amount is None else BAND_LABELS[0 if amount <= 1000 else 1 if amount <= 3000 else 2]
        people.append((len(rows), rows[0].discontinued, {"sebi_category": first.sebi_category, "city_tier": first.city_tier, "sip_band": band, "occupation_type": first.occupation_type}))
    want = []
    for name in people[0][2]:
        known = [(d, e, a[name]) for d, e, a in people if a[name] is not None]
        shortest = min(d for d, e, _ in known if e)
        groups = sorted({g for d, _, g in known if d >= shortest})
        surplus, covariance = np.zeros(len(groups)), np.zeros((len(groups),) * 2)
        for t in {d for d, e, _ in known if e}:
            n = np.array([sum(d >= t and g == x for d, _, g in known) for x in groups], float)
            died = np.array([sum(d == t and e and g == x for d, e, g in known) for x in groups], float)
            total, dead = n.sum(), died.sum()
            surplus += died - dead * n / total
            if total > 1:
                for i in range(len(groups)):
                    for j in range(len(groups)):
                        covariance[i, j] += dead * (total - dead) / (total - 1) * n[i] / total * ((i == j) - n[j] / total)
        chi_square = surplus[1:] @ np.linalg.solve(covariance[1:, 1:], surplus[1:])
        want.append((name, len(known), sum(e for _, e, _ in known), len(groups), chi_square, round(survival.chi_square_tail(chi_square, len(groups) - 1), 6)))
    same(outlook.segment_survival_test(spark, folder).collect(), want)


def test_log_rank_without_anything_to_compare():
    counts = lambda *rows: np.array(rows)
    assert survival.log_rank(counts([1, 2], [3, 0]), counts([0, 0], [0, 0])) == (0, None, None)
    assert survival.log_rank(counts([1, 2]), counts([0, 2])) == (1, None, None)
    # The second group ends before the first lapse, so one group is left.
    assert survival.log_rank(counts([0, 2], [3, 0]), counts([0, 1], [0, 0])) == (1, None, None)
    # All lapse at once: nothing could have differed.
    assert survival.log_rank(counts([2], [3]), counts([2], [3])) == (2, None, None)


def test_inflow_forecast(spark, folder, panel):
    end = max(r.month_date for r in panel)
    seen, missed, plans = Counter(), Counter(), defaultdict(list)
    for rows in histories(label_lapses(load_panel(spark, folder)).collect()).values():
        state = 0
        for r in rows:
            if r.payment_status in ("Paid", "Missed"):
                seen[r.sebi_category, min(state, 2)] += 1
                missed[r.sebi_category, min(state, 2)] += r.payment_status == "Missed"
            state = state + 1 if r.payment_status == "Missed" else 0
        if rows[-1].month_date == end and not rows[-1].discontinued:
            plans[rows[-1].sebi_category].append((state, rows[-1].sip_amount or 0))
    want = []
    for category, own in plans.items():
        p = [missed[category, s] / seen[category, s] if seen[category, s] else 0.0 for s in range(3)]
        chances = [[float(s == t) for t in range(3)] for s, _ in own]
        for ahead in range(1, 13):
            due = sum(sum(c) * a for c, (_, a) in zip(chances, own))
            pay = [sum((1 - p[s]) * c[s] for s in range(3)) for c in chances]
            chances = [[q, p[0] * c[0], p[1] * c[1]] for q, c in zip(pay, chances)]
            want.append((category, scoring.add_months(end, ahead), sum(map(sum, chances)), due, sum(q * a for q, (_, a) in zip(pay, own))))
    same(outlook.inflow_forecast(spark, folder).collect(), want)


def test_area_counts_all_pairs(spark):
    pick = random.Random(2)
    rows = [("a", float(pick.random() < 0.3), pick.randrange(8)) for _ in range(200)] + [("b", 0.0, 1), ("b", 0.0, 2)]
    got = dict(scoring.area_under_curve(spark.createDataFrame(rows, "part string, label double, v int"), "part", "v").collect())
    yes, no = ([v for part, y, v in rows if part == "a" and y == label] for label in (1.0, 0.0))
    assert got["a"] == pytest.approx(sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no)))
    assert got["b"] is None


def test_backtest_beats_the_missed_count(spark, sf001):
    """The groups are those of the labelled histories, and the score finds lapses better than counting misses."""
    people = histories(load_panel(spark, sf001).collect())
    lapse = {i: ends[0] for i, rows in people.items() if (ends := [rows[a + 2].month_date for a, b, _ in miss_runs(rows) if b - a >= 2])}
    found = outlook.risk_score_backtest(spark, sf001).collect()
    assert sorted(r.cutoff_month for r in found) == list(outlook.BACKTEST_CUTOFFS)
    for r in found:
        scored = {i for i, rows in people.items() if any(x.month_date == r.cutoff_month for x in rows) and lapse.get(i, dt.date.max) > r.cutoff_month}
        lapsed = {i for i in scored if lapse.get(i, dt.date.max) <= scoring.add_months(r.cutoff_month, 6)}
        assert (r.scored_investors, r.lapsed_investors) == (len(scored), len(lapsed))
        misses = {i: sum(x.payment_status == "Missed" and x.month_date <= r.cutoff_month for x in people[i]) for i in scored}
        won = sum((misses[a] > misses[b]) + (misses[a] == misses[b]) / 2 for a in lapsed for b in scored - lapsed)
        assert r.missed_count_auc == pytest.approx(won / len(lapsed) / len(scored - lapsed))
        assert r.score_auc >= 0.70 and r.score_auc > r.missed_count_auc


def test_backtest_in_a_session_with_an_observed_query(spark):
    """Models still score after any query of the session was observed, as loading the panel table does."""
    spark.range(1).observe(Observation(), F.count("*").alias("rows")).collect()
    rows = []  # made up for the test: five investors for each history, one letter a month
    for i, payments in enumerate(["PMPMMM", "PPPPMPMMM", "PPPPPPPPP"] * 5):
        for m, paid in enumerate(payments, 1):
            status = "Paid" if paid == "P" else "Missed"
            rows.append((f"I{i:02d}", "S", "S", "Equity", dt.date(2024, m, 1), m, 500, status, None, None, "Tier 1", None, 0, None, dt.datetime(2024, m, 5)))
    found = scoring.risk_score_backtest(spark.createDataFrame(rows, FEED_SCHEMA), (dt.date(2024, 6, 1),), 3, (3,)).collect()
    assert [tuple(r) for r in found] == [(dt.date(2024, 6, 1), 10, 5, 1.0, 1.0)]


def test_empty_feed(spark, sf001):
    feed = read_feed(spark, sf001).limit(0)
    from lapsewise.operators import forecast, restatement
    from lapsewise.sources.feed import clean_panel

    panel = clean_panel(feed)
    assert restatement.lapse_restatement_report(feed).count() == 0
    assert returns.plan_returns(panel).count() == 0
    assert survival.segment_survival_test(label_lapses(panel)).count() == 0
    assert forecast.inflow_forecast(label_lapses(panel), F.lit(dt.date(2026, 6, 1))).count() == 0
