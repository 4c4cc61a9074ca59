"""Jobs on large tables do no more work than their result needs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.operators import scoring
from lapsewise.operators.checks import duplicate_month_report
from lapsewise.operators.common import with_miss_runs
from lapsewise.operators.explore import slice_panel
from lapsewise.schema import EVENTS_SCHEMA, FEED_COLUMNS, FEED_SCHEMA
from lapsewise.session import scratch_path
from lapsewise.sources import tables
from lapsewise.sources.feed import clean_panel
from lapsewise.streaming import events as ev
from lapsewise.streaming import feed as fd
from tests.compare_rows import rows_match
from tests.hand_panel import hand_feed


def _plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _delivery(investor: str | None, month: int, day: int, **values) -> tuple:
    row = {"investor_id": investor, "month_date": dt.date(2024, month, 1), "payment_status": "Paid", "received_at": dt.datetime(2024, 6, day)}
    return tuple((row | values).get(c) for c in FEED_COLUMNS)


def test_duplicate_months_group_by_few_columns(spark):
    """The deliveries are made up: values that only change places between columns are different rows."""
    rows = [_delivery("A", 1, 1, scheme_name="x"), _delivery("A", 1, 1, sebi_category="x"), _delivery("A", 1, 1, scheme_name="x"), _delivery("B", 1, 1)]
    rows += [_delivery("A", 2, 1), _delivery("A", 2, 2, payment_status=" missed"), _delivery("A", 2, 3, payment_status="?")]
    report = duplicate_month_report(spark.createDataFrame(rows, FEED_SCHEMA))
    assert sorted((r.month_date.month, r.delivered_rows, r.distinct_rows, r.distinct_statuses) for r in report.collect()) == [(1, 3, 2, 1), (2, 3, 3, 3)]
    groups = [line for line in _plan(report).splitlines() if "Aggregate" in line]
    assert groups and not any("scheme_name" in line for line in groups)


def test_merge_reduces_only_rows_that_share_a_key(spark):
    path, reduced = f"{scratch_path(spark, 't-keys')}/t", []

    def latest(rows: DataFrame) -> DataFrame:
        reduced.append(rows.count())
        return tables.latest_arrival(rows)

    def merge(*rows: tuple) -> None:
        batch = spark.createDataFrame(rows, FEED_SCHEMA)
        tables.merge_partitions(batch, path, "month_date", ("investor_id", "month_date"), latest, FEED_SCHEMA, FEED_COLUMNS)

    merge(*[_delivery(i, 1, 5) for i in (None, "A", "B", "C", "D")])
    merge(_delivery("A", 1, 6), _delivery("B", 1, 4), _delivery(None, 1, 7), _delivery("E", 1, 1))
    assert reduced == [5, 7]
    got = tables.read_partitioned(spark, path, FEED_SCHEMA, FEED_COLUMNS).collect()
    assert {r.investor_id: r.received_at.day for r in got} == {None: 7, "A": 6, "B": 5, "C": 5, "D": 5, "E": 1}
    assert len(got) == 6


def test_merge_reads_a_batch_once(spark):
    """The deliveries are made up: one comes twice, some lack an investor or an arrival time, and a batch may be empty."""
    path = f"{scratch_path(spark, 't-once')}/t"
    late = [_delivery("A", 1, 5), _delivery("A", 1, 5), _delivery(None, 2, 3), _delivery("B", 1, 1, received_at=None)]
    batches = {"late": late, "undated": [_delivery("C", 1, 1, received_at=None)], "empty": []}
    for name, rows in batches.items():
        read = spark.sparkContext.accumulator(0)
        counted = spark.sparkContext.parallelize(rows, 2).map(lambda r, read=read: (read.add(1), r)[1])
        tables.merge_feed_batch(spark.createDataFrame(counted, FEED_SCHEMA), path, name)
        assert read.value == len(rows)
    assert tables.committed_batches(spark, path) == {"late": "2024-06-05 00:00:00", "undated": "", "empty": ""}
    assert tables.read_partitioned(spark, path, FEED_SCHEMA, FEED_COLUMNS).count() == 4


def test_slice_blanks_other_rows_before_they_meet(spark):
    """The rows are made up: some lack an investor, tier or category, one comes twice, and rows outside of the slice set the cohort."""
    fits = {"city_tier": "Tier 1", "sebi_category": "Debt", "sip_amount": 5}
    rows = [_delivery("A", 1, 1, city_tier="Tier 2", sebi_category="Debt"), _delivery("A", 2, 1, **fits), _delivery("A", 2, 1, **fits), _delivery("A", 3, 1, **fits | {"sebi_category": None})]
    rows += [_delivery(None, 2, 1), _delivery(None, 3, 1, **fits), _delivery("B", 3, 1, **fits), _delivery("C", 1, 1, city_tier="Tier 1")]
    panel = spark.createDataFrame(rows, FEED_SCHEMA)
    sliced = slice_panel(panel, [dt.date(2024, 1, 1), dt.date(2024, 2, 1)], ["Tier 1"], ["Debt"], keep_cohort=True)
    wanted = [(*rows[i], dt.date(2024, cohort, 1)) for i, cohort in ((1, 1), (2, 1), (5, 2))]
    ok, difference = rows_match(sliced.collect(), wanted)
    assert ok, difference
    assert "Tier 1" in _plan(sliced).partition("Window")[2]
    assert slice_panel(panel).count() == len(rows) and slice_panel(panel, city_tiers=[]).count() == 0


def test_alert_state_is_an_aggregate(spark):
    """The events are made up: one is resent, and A's third miss in a row comes last but one."""
    event = lambda i, month, status, ingest: (i, "A", "S", dt.date(2024, month, 1), status, 1, None, dt.datetime(2024, month, 2), dt.datetime(2024, 9, ingest))
    rows = [event(4, 4, "Missed", 1), event(1, 1, "Missed", 2), event(1, 1, "Missed", 3), event(3, 3, "Missed", 4), event(2, 2, "Missed", 5), event(5, 5, None, 6), event(6, 6, "Missed", 7)]
    alerts = ev.alert_updates(spark.createDataFrame(rows, EVENTS_SCHEMA))
    assert sorted((r.event_id or 0, r.alert_type or "") for r in alerts.collect()) == [(0, ""), (1, "first_miss"), (3, "lapse"), (6, "first_miss")]
    assert "Pandas" not in _plan(alerts)


def test_each_labelling_run_scans_its_own_month(spark, monkeypatch):
    scanned = []
    files = lambda feed: {r[0].split("month=")[1][:10] for r in feed.select(F.input_file_name()).collect()}
    monkeypatch.setattr(fd, "label_month", lambda feed, *_: scanned.append(files(feed)))
    monkeypatch.setattr(fd, "read_labelled", lambda *_: None)
    rows = spark.createDataFrame([_delivery("A", m, 1) for m in (1, 2, 3)], FEED_SCHEMA)
    fd.incremental_lapse_labeling(rows, scratch_path(spark, "t-own"), dt.date(2024, 1, 1), dt.date(2024, 3, 1))
    assert scanned == [{"2024-01-01"}, {"2024-02-01"}, {"2024-03-01"}]


@pytest.mark.parametrize("rows", [3, 0])
def test_panel_load_writes_the_rows_once(spark, monkeypatch, rows):
    panel = spark.createDataFrame([_delivery("A", m + 1, 1) for m in range(rows)], FEED_SCHEMA)
    monkeypatch.setattr(type(panel), "checkpoint", lambda *_: pytest.fail("the rows are stored a second time"))
    loaded = tables.load_panel_table(panel, table=f"panel_once_{rows}", database="lapsewise_once", location=scratch_path(spark, "wh"), buckets=2)
    assert loaded.count() == rows


def test_runs_of_misses_serve_every_cutoff(spark):
    panel = clean_panel(hand_feed(spark))
    runs = with_miss_runs(panel)
    for month in (2, 4, 6):
        cutoff = dt.date(2024, month, 1)
        ok, difference = rows_match(scoring.features_from_runs(runs, cutoff).collect(), scoring.risk_features(panel, cutoff).collect())
        assert ok, difference
