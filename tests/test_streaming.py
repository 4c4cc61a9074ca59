"""Streaming jobs: micro-batch boundaries, arrival order and restarts do not change results."""

from __future__ import annotations

import datetime
import os
import random
import shutil
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lapsewise.operators.lapses import label_lapses
from lapsewise.schema import EVENTS_SCHEMA, FEED_SCHEMA
from lapsewise.session import scratch_path
from lapsewise.sources import tables
from lapsewise.sources.feed import clean_panel, load_panel, read_feed
from lapsewise.streaming import events as ev
from lapsewise.streaming import feed as fd
from lapsewise.streaming.sources import stream_parquet
from tests.compare_rows import rows_match


def _split(path: str, parts: int, order: str | None, seed: int = 7) -> str:
    """Copies a table into ``parts`` files, in ``order`` or shuffled, to drive several micro-batches."""
    table = pq.read_table(path)
    if order:
        table = table.sort_by(order)
    else:
        table = table.take(np.random.default_rng(seed).permutation(table.num_rows))
    folder = tempfile.mkdtemp(prefix="run-stream-")
    chunk = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * chunk, chunk), f"{folder}/part-{i:03d}.parquet", coerce_timestamps="us")
    return folder


def _stage(src: str, files: list[str]) -> str:
    folder = tempfile.mkdtemp(prefix="run-arrivals-")
    for name in files:
        os.link(f"{src}/{name}", f"{folder}/{name}")
    return folder


@pytest.fixture(scope="module")
def event_files(sf001):
    return _split(f"{sf001}/payment_events.parquet", 6, None)


def _expected_unique(spark, sf001):
    events = spark.read.parquet(f"{sf001}/payment_events.parquet")
    return ev._earliest_ingest(events).select(*ev.EVENT_COLUMNS)


def test_event_dedup_with_restart(spark, sf001, event_files):
    names = sorted(os.listdir(event_files))
    arrivals = _stage(event_files, names[:3])
    root = scratch_path(spark, "t-dedup")
    ev.dedup_events(stream_parquet(spark, arrivals, EVENTS_SCHEMA, files_per_trigger=1), f"{root}/t", f"{root}/c")
    for name in names[3:]:
        os.link(f"{event_files}/{name}", f"{arrivals}/{name}")
    ev.dedup_events(stream_parquet(spark, arrivals, EVENTS_SCHEMA, files_per_trigger=1), f"{root}/t", f"{root}/c")
    got = ev.read_unique_events(spark, f"{root}/t").collect()
    ok, msg = rows_match(got, _expected_unique(spark, sf001).collect())
    assert ok, msg


def test_status_counts(spark, sf001, event_files):
    root = scratch_path(spark, "t-counts")
    ev.monthly_status_counts(stream_parquet(spark, event_files, EVENTS_SCHEMA, files_per_trigger=2), f"{root}/t", f"{root}/c")
    got = ev.read_counts(spark, f"{root}/t").collect()
    unique = _expected_unique(spark, sf001)
    want = unique.groupBy("due_month", "scheme_code").agg(
        F.count("*"),
        F.count_if(F.col("payment_status") == "Paid"),
        F.count_if(F.col("payment_status") == "Missed"),
        F.coalesce(F.sum(F.when(F.col("payment_status") == "Missed", F.col("amount"))), F.lit(0)).cast("bigint"),
    ).collect()
    ok, msg = rows_match(got, want)
    assert ok, msg


def _alerts_by_brute_force(spark, sf001):
    unique = _expected_unique(spark, sf001).toPandas()
    out = []
    for inv, g in unique.groupby("investor_id"):
        g = g.sort_values(["due_month", "event_time", "event_id"])
        run = 0
        for row in g.itertuples(index=False):
            run = run + 1 if row.payment_status == "Missed" else 0
            if run in (1, 3):
                out.append((inv, row.due_month, int(row.event_id), "first_miss" if run == 1 else "lapse"))
    return out


def test_miss_alerts_out_of_order_with_restart(spark, sf001, event_files):
    names = sorted(os.listdir(event_files))
    arrivals = _stage(event_files, names[:2])
    root = scratch_path(spark, "t-alerts")
    ev.miss_alerts(stream_parquet(spark, arrivals, EVENTS_SCHEMA, files_per_trigger=1), f"{root}/t", f"{root}/c")
    for name in names[2:]:
        os.link(f"{event_files}/{name}", f"{arrivals}/{name}")
    ev.miss_alerts(stream_parquet(spark, arrivals, EVENTS_SCHEMA, files_per_trigger=1), f"{root}/t", f"{root}/c")
    got = ev.read_alerts(spark, f"{root}/t").collect()
    ok, msg = rows_match(got, _alerts_by_brute_force(spark, sf001))
    assert ok, msg


def test_alerts_of_a_repeated_batch(spark):
    table, month = f"{scratch_path(spark, 't-repeat')}/t", datetime.date(2024, 1, 1)
    marker = ("a", None, None, None)
    first = spark.createDataFrame([marker, ("a", month, 1, "first_miss")], ev.ALERT_SCHEMA)
    for _ in range(2):
        ev.merge_alerts(first, table)
        assert [tuple(r) for r in ev.read_alerts(spark, table).collect()] == [("a", month, 1, "first_miss")]
    ev.merge_alerts(spark.createDataFrame([marker], ev.ALERT_SCHEMA), table)
    assert ev.read_alerts(spark, table).count() == 0


def test_merge_stopped_while_it_replaces_partitions(spark, monkeypatch):
    path = f"{scratch_path(spark, 't-stop')}/t"
    month = datetime.date(2024, 1, 1)

    def batch(event_id: int):
        stamp = datetime.datetime(2024, 1, 2)
        row = {"event_id": event_id, "investor_id": "a", "due_month": month, "event_time": stamp, "ingest_time": stamp}
        return spark.createDataFrame([tuple(row.get(c) for c in ev.EVENT_COLUMNS)], EVENTS_SCHEMA)

    def stop(*_):
        shutil.rmtree(f"{path}/due_month={month}")
        raise RuntimeError("stopped")

    ev.merge_unique_events(batch(1), path)
    with monkeypatch.context() as m:
        m.setattr(tables, "_replace_partitions", stop)
        with pytest.raises(RuntimeError):
            ev.merge_unique_events(batch(2), path)
    ev.merge_unique_events(batch(2), path)
    assert sorted(r.event_id for r in ev.read_unique_events(spark, path).collect()) == [1, 2]


def test_panel_append_equals_clean_panel(spark, odd):
    files = _split(f"{odd}/sip_payments.parquet", 5, None)
    root = scratch_path(spark, "t-append")
    fd.panel_append(stream_parquet(spark, files, FEED_SCHEMA, files_per_trigger=1), f"{root}/t", f"{root}/c")
    from lapsewise.sources.tables import read_partitioned
    from lapsewise.schema import FEED_COLUMNS

    got = read_partitioned(spark, f"{root}/t", FEED_SCHEMA, FEED_COLUMNS).collect()
    ok, msg = rows_match(got, load_panel(spark, odd).collect())
    assert ok, msg


def test_incremental_labelling_equals_batch(spark, data_root):
    folder = f"{data_root}/sf0.001"
    feed = read_feed(spark, folder)
    first, last = feed.agg(F.min("month_date"), F.max("month_date")).first()
    root = scratch_path(spark, "t-incr")
    months = fd.months_between(first, last)
    # Stop after a third of the months, repeat the last one, then resume.
    cut = len(months) // 3
    fd.incremental_lapse_labeling(feed, root, first, months[cut])
    fd.label_month(feed, root, months[cut], months[cut - 1])
    got = fd.incremental_lapse_labeling(feed, root, first, last).collect()
    want = label_lapses(clean_panel(feed)).collect()
    ok, msg = rows_match(got, want)
    assert ok, msg


def test_incremental_labelling_keeps_rows_of_any_day(spark):
    """Instalments made up for the test: some months hold several, and runs of misses cross month ends."""
    pick = random.Random(4)
    days = [datetime.date(2024, 1, 1) + datetime.timedelta(days=d) for d in range(0, 150, 11)]
    rows = []
    for i in range(40):
        for day in pick.sample(days, 10):
            status = pick.choice(["Missed", "Missed", "Paid", None])
            rows.append((f"I{i}", "S", "S", "C", day, 1, 100, status, None, None, None, None, None, None, datetime.datetime(2024, 12, 1)))
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    got = fd.incremental_lapse_labeling(feed, scratch_path(spark, "t-days"), min(days), max(days)).collect()
    ok, msg = rows_match(got, label_lapses(clean_panel(feed)).collect())
    assert ok, msg
