"""Scheme scorecard, collection efficiency, scheme switches, post-lapse payments and debit failures, worked out by hand.

All investors, schemes and payments here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lapsewise.operators import checks, churn
from lapsewise.schema import FEED_SCHEMA
from lapsewise.sources.feed import clean_panel
from tests.hand_panel import hand_feed


def d(m):
    return dt.date(2024, m, 1)


def row(inv, scheme, month, status, amount=1000, flag=0, lapse=None, day=5):
    return (
        inv,
        scheme,
        scheme,
        "Equity",
        d(month),
        month,
        amount,
        status,
        None,
        None,
        "Tier 1",
        None,
        flag,
        d(lapse) if lapse else None,
        dt.datetime(2024, month, day, 12, 0, 0),
    )


@pytest.fixture(scope="module")
def hand_panel(spark):
    return clean_panel(hand_feed(spark)).cache()


def test_scheme_scorecard(spark, hand_panel):
    schemes = spark.createDataFrame(
        [("SCH1", "One", "Equity", "House A"), ("SCH2", "Two", "Equity", "House B"), ("SCH4", "Four", "Debt", "House A"), ("SCH5", "Five", "Debt", "House C")],
        "scheme_code string, scheme_name string, sebi_category string, fund_house string",
    )
    got = {r.scheme_code: tuple(r)[1:] for r in churn.scheme_scorecard(hand_panel, schemes).collect()}
    assert got == {
        "SCH1": ("One", "House A", 2, 2, 100.0, 77.78, 4.5, 2000),
        "SCH2": ("Two", "House B", 2, 1, 50.0, 60.0, 7.0, 14002),
        "SCH3": (None, None, 1, 0, 0.0, 0.0, None, 24008),
        "SCH4": ("Four", "House A", 1, 0, 0.0, 28.57, None, 25000),
        "SCH5": ("Five", "House C", 1, 1, 100.0, 75.0, 4.0, 1000),
    }


def test_monthly_collection_efficiency(spark):
    rows = [
        row("A", "S1", 1, "Paid", 1000),
        row("B", "S1", 1, "missed ", 500),
        row("C", "S1", 1, None, 700),
        row("D", "S1", 1, "Paid", None),
        row("A", "S1", 2, "Missed", 300),
        row("C", "S1", 2, "unknown", 900),
        row("A", "S1", 3, "Paid", 1),
        row("B", "S1", 3, "Missed", 31),
        row("C", "S1", 4, None, 100),
    ]
    panel = clean_panel(spark.createDataFrame(rows, FEED_SCHEMA))
    got = [tuple(r) for r in churn.monthly_collection_efficiency(panel).orderBy("month_date").collect()]
    # 1 of 32 is 3.125 per cent: halves round away from zero.
    assert got == [(d(1), 1500, 1000, 66.67), (d(2), 300, 0, 0.0), (d(3), 32, 1, 3.13)]


def test_scheme_switch_report(spark):
    rows = [
        row("X", "S1", 1, "Paid"),
        row("X", "S1", 2, "Paid"),
        row("X", "S1", 3, "Paid", day=5),
        row("X", "S2", 3, "Paid", day=20),
        row("X", "S2", 4, "Missed"),
        row("X", "S2", 4, "Missed"),
        row("X", "S1", 6, "Paid"),
        row("Y", "S3", 1, "Paid"),
        row("Y", "S3", 2, None),
    ]
    panel = clean_panel(spark.createDataFrame(rows, FEED_SCHEMA))
    got = [tuple(r) for r in checks.scheme_switch_report(panel).orderBy("investor_id", "month_date").collect()]
    # The correction of month 3 moves the switch there; the copies of month 4 collapse.
    assert got == [("X", d(3), "S1", "S2", "Equity", 1), ("X", d(6), "S2", "S1", "Equity", 2)]


def test_lapse_reactivation_report(spark):
    rows = [
        *[row("Z", "S1", m, s, 2000, 1, 3) for m, s in ((1, "Missed"), (2, "Missed"), (3, "Missed"), (4, "Paid"), (5, "Paid"), (6, None))],
        *[row("W", "S1", m, "Missed", 1000, 1, 3) for m in (1, 2, 3, 4)],
        *[row("V", "S1", m, "Paid", 1000) for m in (1, 2, 3)],
        row("U", "S1", 1, "Missed", 500, 1, 4),
        row("U", "S1", 2, "Paid", 500, 1, 2),
        row("U", "S1", 3, "Paid", 500, 1, 4),
        row("U", "S1", 4, "Missed", 500, 1, 4),
    ]
    panel = clean_panel(spark.createDataFrame(rows, FEED_SCHEMA))
    got = {r.investor_id: tuple(r)[1:] for r in checks.lapse_reactivation_report(panel).collect()}
    # U's rows disagree on the lapse date; the earliest, month 2, is taken.
    assert got == {
        "Z": (d(3), 3, 2, 0, d(4), d(6), 4000),
        "U": (d(2), 2, 1, 1, d(3), d(4), 500),
    }


def test_churn_by_occupation(spark):
    rows = [row("A", "S1", 1, "Paid", flag=1, lapse=1), row("B", "S1", 1, "Paid"), row("C", "S1", 1, "Paid")]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    occupations = {"A": " Salaried", "B": "Salaried ", "C": None}
    mapping = F.create_map(*[F.lit(x) for kv in occupations.items() for x in kv])
    panel = clean_panel(feed.withColumn("occupation_type", mapping[F.col("investor_id")]))
    got = [tuple(r) for r in churn.churn_by_occupation(panel).collect()]
    assert got == [("Salaried", 2, 1, 50.0), (None, 1, 0, 0.0)]


def test_event_failure_reasons(spark):
    def ts(day, hour=0):
        return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)

    events = spark.createDataFrame(
        [
            (1, "A", "S1", d(1), "Missed", 1000, "INSUFFICIENT_FUNDS", ts(5), ts(5, 1)),
            (1, "A", "S1", d(1), "Missed", 1000, "INSUFFICIENT_FUNDS", ts(5), ts(6)),
            (2, "A", "S1", d(1), "Missed", 1000, "INSUFFICIENT_FUNDS", ts(8), ts(8, 1)),
            (3, "B", "S1", d(1), "Missed", 500, None, ts(5), ts(5, 2)),
            (4, "C", "S1", d(1), "Paid", 700, None, ts(5), ts(5, 3)),
            (5, "C", "S1", d(2), "Missed", 700, "ACCOUNT_CLOSED", ts(5), ts(5, 4)),
        ],
        "event_id bigint, investor_id string, scheme_code string, due_month date, payment_status string, amount int, "
        "failure_reason string, event_time timestamp, ingest_time timestamp",
    )
    got = {(r.due_month, r.failure_reason): tuple(r)[2:] for r in checks.event_failure_reasons(events).collect()}
    # Event 1 is resent and counts once; A's retry, event 2, is a second debit.
    assert got == {
        (d(1), "INSUFFICIENT_FUNDS"): (2, 1, 2000, 66.67),
        (d(1), None): (1, 1, 500, 33.33),
        (d(2), "ACCOUNT_CLOSED"): (1, 1, 700, 100.0),
    }
