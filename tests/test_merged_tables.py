"""Tables that grow by merges, and the panel filled from a second source."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from lapsewise.operators.backfill import backfill_panel
from lapsewise.operators.lapses import LABEL_COLUMNS
from lapsewise.operators.profiles import current_investor_profile, investor_profile_history
from lapsewise.plans import outlook
from lapsewise.schema import CSV_LINES_SCHEMA, FEED_SCHEMA, PANEL_COLUMNS, PANEL_SCHEMA, TABLE_SCHEMAS
from lapsewise.session import scratch_path
from lapsewise.sources import profile_tables
from lapsewise.sources.feed import clean_panel, load_panel, read_table
from tests.compare_rows import rows_match
from tests.hand_panel import hand_feed
from tests.panel_loops import histories, miss_runs


def version(investor: str, day: int, tier: str | None, kyc: str = "Verified") -> tuple:
    return (investor, dt.date(2024, 1, 1), 1990, tier, None, kyc, None, dt.datetime(2024, 3, day))


# Made up for the test: B's second version comes late and lies between two equal ones.
LOG = [
    version("A", 1, "Tier 1"), version("A", 5, "tier-1"), version("A", 9, "Tier 2"), version("A", 9, "Tier 2"),
    version("B", 1, "Tier 1"), version("B", 7, "Tier 1"), version("B", 4, None), version("C", 2, "Tier 3", "Pending"), version("C", 2, "Tier 3"),
]


@pytest.mark.parametrize("seed", range(3))
def test_profile_tables_do_not_depend_on_the_batches(spark, seed):
    log = lambda rows: spark.createDataFrame(rows, TABLE_SCHEMAS["investors"])
    pick = random.Random(seed)
    rows = pick.sample(LOG, len(LOG))
    cut = pick.randint(1, len(rows) - 1)
    batches = [rows[:cut], rows[cut:], rows[:cut], []]
    current, history = scratch_path(spark, "current"), scratch_path(spark, "history")
    for batch in batches:
        profile_tables.merge_current_profiles(log(batch), current, parts=2)
        profile_tables.merge_profile_history(log(batch), history, parts=2)
    found = profile_tables.read_profile_history(spark, history).select("investor_id", F.dayofmonth("valid_from"), F.dayofmonth("valid_to"), "is_current", "city_tier", "kyc_status")
    assert sorted(map(tuple, found.collect())) == [
        ("A", 1, 9, False, "Tier 1", "Verified"),
        ("A", 9, None, True, "Tier 2", "Verified"),
        ("B", 1, 4, False, "Tier 1", "Verified"),
        ("B", 4, 7, False, None, "Verified"),
        ("B", 7, None, True, "Tier 1", "Verified"),
        ("C", 2, None, True, "Tier 3", "Pending"),
    ]
    now = profile_tables.read_current_profiles(spark, current)
    assert sorted(map(tuple, now.select("investor_id", F.dayofmonth("updated_at"), "city_tier", "kyc_status").collect())) == [
        ("A", 9, "Tier 2", "Verified"), ("B", 7, "Tier 1", "Verified"), ("C", 2, "Tier 3", "Pending"),
    ]
    for table, direct in ((found, investor_profile_history(log(LOG))), (now, current_investor_profile(log(LOG)))):
        assert table.count() == direct.count()


def test_backfill_by_hand(spark):
    """The export lines are made up: they fill B's gap, repeat A's rows and bring a new investor."""
    panel = clean_panel(hand_feed(spark)).filter("investor_id IN ('A', 'B') AND NOT (investor_id = 'B' AND month_date = '2024-03-01')")
    row = lambda file, line, investor, month, status: (file, line, investor, "X", " X ", "Debt", month and dt.date(2024, month, 1), 9, 100, status, None, None, "tier-1", " ", 0, None)
    exports = [
        row("a", 1, "B", 3, "paid"), row("b", 1, "B", 3, " MISSED"), row("b", 1, "B", 3, " MISSED"), row("a", 9, "B", 3, "Paid"), row("b", 2, "A", 1, "Paid"),
        row("b", 3, "N", 1, "Missed"), row("b", 4, "N", 2, "Missed"), row("b", 5, None, 2, "Missed"), row("b", 6, "N", None, "Missed"),
    ]
    schema = "source_file string, line_number long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in panel.schema if f.name in PANEL_COLUMNS)
    got = backfill_panel(panel, spark.createDataFrame(exports, schema)).select("investor_id", F.month("month_date"), "tenure_months", "payment_status", "discontinued", F.month("discontinuation_date"), "source")
    # B pays, then misses February, March (filled) and April: a lapse, so May and June are dropped.
    assert sorted(map(tuple, got.collect())) == sorted([
        *[("A", m, m, "Missed", 1, 3, "feed") for m in (1, 2, 3)],
        *[("B", m, m, s, 1, 4, "export" if m == 3 else "feed") for m, s in ((1, "Paid"), (2, "Missed"), (3, "Missed"), (4, "Missed"))],
        ("N", 1, 1, "Missed", 0, None, "export"), ("N", 2, 2, "Missed", 0, None, "export"),
    ])


def test_backfill_carries_no_old_labels(spark):
    """The rows are made up: some lack an investor, status or texts, and all hold labels that their payments contradict."""
    row = lambda investor, month, status: (investor, "X", None, None, dt.date(2024, month, 1), 40, None, status, None, None, None, None, 1, dt.date(2020, 1, 1))
    arrived = [(*row(*r), dt.datetime(2024, 6, 1)) for r in ((None, 1, "Missed"), (None, 2, None), ("A", 2, "Paid"), ("A", 2, "Paid"))]
    exported = [("a", line, *row(*r)) for line, r in enumerate((("A", 1, "Missed"), ("A", 1, None), ("A", 2, "Missed")))]
    exports = spark.createDataFrame(exported, T.StructType([*CSV_LINES_SCHEMA[:2], *PANEL_SCHEMA]))
    filled = backfill_panel(clean_panel(spark.createDataFrame(arrived, FEED_SCHEMA)), exports)
    got = filled.select("investor_id", F.month("month_date"), "tenure_months", "payment_status", "discontinued", "discontinuation_date", "source").collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        (None, 1, 1, "Missed", 0, None, "feed"), (None, 2, 2, None, 0, None, "feed"),
        ("A", 1, 1, None, 0, None, "export"), ("A", 2, 2, "Paid", 0, None, "feed"),
    ], key=str)
    groups = [line for line in filled._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in line]
    assert len(groups) == 2 and not any(c in line for c in LABEL_COLUMNS for line in groups)


def test_acquisition_funnel(spark, odd):
    people = histories(load_panel(spark, odd).collect())
    months = defaultdict(list)
    for r in current_investor_profile(read_table(spark, odd, "investors")).collect():
        months[r.registered_on.replace(day=1)].append((r.registered_on, people.get(r.investor_id, [])))
    want = []
    for month, found in months.items():
        started = [(day, rows) for day, rows in found if rows]
        waits = [(rows[0].month_date - day).days for day, rows in started]
        year = sum(Counter(r.payment_status for r in rows)["Paid"] >= 12 for _, rows in started)
        lapsed = sum(any(b - a >= 2 for a, b, _ in miss_runs(rows)) for _, rows in started)
        want.append((month, len(found), len(started), year, lapsed, sum(waits) / len(waits) if waits else None))
    ok, difference = rows_match(outlook.acquisition_funnel(spark, odd).collect(), want)
    assert ok, difference
