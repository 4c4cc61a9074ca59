"""Contact triggers, priorities, technical lapses, scheme assets and step-ups against plain loops over the same tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from lapsewise.functions.exprs import BAND_LABELS
from lapsewise.operators import outreach
from lapsewise.operators.lapses import label_lapses
from lapsewise.plans import outlook
from lapsewise.sources.feed import clean_panel, load_panel, read_table
from pyspark.sql import functions as F
from tests.compare_rows import rows_match
from tests.hand_panel import hand_feed
from tests.panel_loops import histories


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def people(spark, folder):
    return histories(load_panel(spark, folder).collect())


def same(got, want):
    ok, difference = rows_match(got, want)
    assert ok, difference


def lapse_at(missed: list[bool]) -> int | None:
    """The position that completes the first three misses in a row."""
    return next((i for i in range(2, len(missed)) if all(missed[i - 2 : i + 1])), None)


def runs_so_far(missed: list[bool]) -> list[int]:
    runs = []
    for m in missed:
        runs.append((runs[-1] if runs else 0) + 1 if m else 0)
    return runs


def labelled(people) -> dict[str, tuple[list, list[int], bool]]:
    """Each investor's rows up to the lapse, the misses in a row at each, and whether they lapse."""
    out = {}
    for i, rows in people.items():
        missed = [r.payment_status == "Missed" for r in rows]
        end = lapse_at(missed)
        n = len(rows) if end is None else end + 1
        out[i] = rows[:n], runs_so_far(missed[:n]), end is not None
    return out


def test_outreach_trigger_comparison(spark, folder, people):
    contacts, reached, lapses = Counter(), defaultdict(list), Counter()
    for rows, runs, lapsed in labelled(people).values():
        category, last = rows[0].sebi_category, len(rows) - 1
        lapses[category] += lapsed
        marks = {"first_instalment": [0], "month_10": [9] if last >= 9 else [], **{n: [i for i, r in enumerate(runs) if r == k] for n, k in (("first_miss", 1), ("second_miss", 2))}}
        for trigger, at in marks.items():
            contacts[category, trigger] += len(at)
            notice = [last - i for i in at if lapsed and 1 <= last - i <= 6]
            if notice:
                reached[category, trigger].append(max(notice))
    want = []
    for (category, trigger), n in contacts.items():
        found = reached[category, trigger]
        means = (n / len(found), sum(found) / len(found)) if found else (None, None)
        want.append((category, trigger, n, lapses[category], len(found), *means))
    same(outlook.outreach_trigger_comparison(spark, folder).collect(), want)


def test_retention_priority_list(spark, folder, people):
    plans, seen, end = [], Counter(), max(r.month_date for rows in people.values() for r in rows)
    for investor, (rows, runs, lapsed) in labelled(people).items():
        for r, before in zip(rows, [0, *runs]):
            seen[r.sebi_category, before, r.payment_status] += 1
        if rows[-1].month_date == end and not lapsed:
            plans.append((investor, rows[-1], runs[-1]))

    def chance(category: str, state: int) -> float:
        missed, paid = seen[category, state, "Missed"], seen[category, state, "Paid"]
        return missed / (missed + paid) if missed + paid else 0.0

    def lapse_within(category: str, months: int, state: int) -> float:
        odds = {s: 0.0 for s in range(3)} | {3: 1.0}
        for _ in range(months):
            odds = {s: chance(category, s) * odds[s + 1] + (1 - chance(category, s)) * odds[0] for s in range(3)} | {3: 1.0}
        return odds[state]

    factor = {(c, s): sum(lapse_within(c, h, s) for h in range(12)) for c in {p[1].sebi_category for p in plans} for s in range(3)}
    losses = {i: max(r.sip_amount or 0, 0) * factor[r.sebi_category, s] for i, r, s in plans}
    total, rank, covered = sum(losses.values()), {}, {}
    ordered, running = sorted(losses.values(), reverse=True), 0.0
    for n, loss in enumerate(ordered, 1):
        running += loss
        rank.setdefault(round(loss, 6), n)
        covered[round(loss, 6)] = 100 * running / total
    want = [(i, r.sebi_category, r.sip_amount, s, losses[i], rank[round(losses[i], 6)], covered[round(losses[i], 6)]) for i, r, s in plans]
    same(outlook.retention_priority_list(spark, folder).collect(), want)


def test_technical_lapse_report(spark, folder, people):
    debits = {}
    for e in read_table(spark, folder, "payment_events").collect():
        at = (e.investor_id, e.due_month)
        debits[at] = max(debits.get(at, ()), (e.event_time, e.event_id, e.payment_status or "", e.failure_reason or ""))
    want = []
    for investor, rows in people.items():
        missed = [r.payment_status == "Missed" for r in rows]
        technical = [m and debits.get((investor, r.month_date), ())[2:] == ("Missed", "TECHNICAL_DECLINE") for r, m in zip(rows, missed)]
        at, later = lapse_at(missed), lapse_at([m and not t for m, t in zip(missed, technical)])
        if at is not None and at != later:
            month = None if later is None else rows[later].month_date
            want.append((investor, rows[at].scheme_code, rows[at].sip_amount, rows[at].month_date, month, sum(technical[at - 2 : at + 1])))
    same(outlook.technical_lapse_report(spark, folder).collect(), want)


def test_technical_lapses_worked_out_by_hand(spark):
    """B lapses in June after misses in April, May and June, G in May, D in August; the debits are made up."""
    day = lambda month, d: dt.datetime(2024, month, d)
    debits = [
        (1, "B", dt.date(2024, 5, 1), "Missed", "TECHNICAL_DECLINE", day(5, 2)),
        (1, "B", dt.date(2024, 5, 1), "Missed", "TECHNICAL_DECLINE", day(5, 2)),
        (2, "G", dt.date(2024, 4, 1), "Missed", "TECHNICAL_DECLINE", day(4, 2)),
        (3, "G", dt.date(2024, 4, 1), "Missed", "INSUFFICIENT_FUNDS", day(4, 3)),
        (4, "D", dt.date(2024, 2, 1), "Missed", "TECHNICAL_DECLINE", day(2, 2)),
    ]
    events = spark.createDataFrame(debits, "event_id long, investor_id string, due_month date, payment_status string, failure_reason string, event_time timestamp")
    panel = clean_panel(hand_feed(spark))
    assert [tuple(r) for r in outreach.technical_lapse_report(panel, events).collect()] == [("B", "SCH1", 1000, dt.date(2024, 6, 1), None, 1)]


def test_empty_panels_give_no_rows(spark):
    none = label_lapses(clean_panel(hand_feed(spark).limit(0)))
    assert outreach.outreach_trigger_comparison(none).count() == 0
    assert outreach.retention_priority_list(none, F.lit(dt.date(2024, 8, 1))).count() == 0


def test_scheme_asset_ledger(spark, folder, people):
    navs, purchases, end = defaultdict(list), defaultdict(list), max(r.month_date for rows in people.values() for r in rows)
    for rows in people.values():
        for r in rows:
            if r.nav_value is not None and 0 < r.nav_value < float("inf"):
                navs[r.scheme_code, r.month_date].append(r.nav_value)
    for rows in people.values():
        at = lapse_at([r.payment_status == "Missed" for r in rows])
        for r in rows:
            if r.payment_status == "Paid" and (r.sip_amount or 0) > 0 and (r.scheme_code, r.month_date) in navs:
                purchases[r.scheme_code].append((r.month_date, r.sip_amount, None if at is None else rows[at].month_date))
    price_of = {k: sum(v) / len(v) for k, v in navs.items()}
    want = []
    for scheme, bought in purchases.items():
        month, before, units = min(b[0] for b in bought), None, 0.0
        while month <= end:
            price = price_of.get((scheme, month), before)
            gain = units * (price - before) if before else 0.0
            so_far = [(a / price_of[scheme, m], lapse) for m, a, lapse in bought if m <= month]
            units = sum(u for u, _ in so_far)
            lapsed = sum(u for u, lapse in so_far if lapse and lapse <= month)
            want.append((scheme, month, sum(a for m, a, _ in bought if m == month), gain, units * price, lapsed * price))
            month, before = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1), price
    same(outlook.scheme_asset_ledger(spark, folder).collect(), want)


def test_step_up_effect(spark, folder, people):
    band = lambda a: None if a is None else BAND_LABELS[(a > 1000) + (a > 3000)]
    next_year = lambda m: m.replace(year=m.year + 1)
    end, steps, peers, found = max(r.month_date for rows in people.values() for r in rows), [], defaultdict(list), defaultdict(list)
    for rows, _, lapsed in labelled(people).values():
        lapse, amount, stepped = rows[-1].month_date if lapsed else None, None, False
        for tenure, r in enumerate(rows, 1):
            old, amount = amount, amount if r.sip_amount is None else r.sip_amount
            rises = not stepped and old is not None and amount > old
            stepped = stepped or rises
            soon = lapse is not None and lapse <= next_year(r.month_date)
            if r.month_date != lapse and next_year(r.month_date) <= end:
                if rises:
                    steps.append(((r.month_date, r.sebi_category, tenure, band(old)), soon))
                elif not stepped:
                    peers[r.month_date, r.sebi_category, tenure, band(amount)].append(soon)
    for cell, soon in steps:
        others = peers.get(cell)
        found[cell[-1]].append((100 * soon, 100 * sum(others) / len(others)) if others else None)
    want = []
    for name, pairs in found.items():
        matched = [p for p in pairs if p]
        want.append((name, len(pairs), len(matched), *[sum(v) / len(matched) for v in zip(*matched)]) if matched else (name, len(pairs), 0, None, None))
    assert want
    same(outlook.step_up_effect(spark, folder).collect(), want)
