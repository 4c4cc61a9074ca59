"""Sources and sinks: strict CSV ingestion, table loads, merges, JDBC and exports."""

from __future__ import annotations

import csv
import datetime as dt
import re
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lapsewise.schema import PANEL_COLUMNS
from lapsewise.session import scratch_path
from lapsewise.sources import csv_lines, export, tables
from lapsewise.sources.feed import load_panel, read_feed
from tests.compare_rows import rows_match


def _brute_force(line: str):
    """Classifies one export line with Python's csv module and datetime, as the rules state."""
    text = line[1:] if line.startswith("\ufeff") else line
    text = text[:-1] if text.endswith("\r") else text
    if text == ",".join(PANEL_COLUMNS):
        return "header", None
    if text == "":
        return "empty", None
    if not re.fullmatch(r'(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*', text):
        return "invalid", None
    fields = next(csv.reader([text]))
    if len(fields) != 14:
        return "invalid", None
    out = []
    for name, value in zip(PANEL_COLUMNS, fields):
        if value == "":
            out.append(None)
            continue
        if name in ("month_date", "discontinuation_date"):
            m = re.fullmatch(r"(\d{1,2})-(\d{1,2})-(\d{4})", value)
            try:
                out.append(dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1))))
            except (AttributeError, ValueError):
                return "invalid", None
        elif name in ("tenure_months", "sip_amount", "age", "discontinued"):
            if not re.fullmatch(r"-?\d+", value) or not -(2**31) <= int(value) < 2**31:
                return "invalid", None
            out.append(int(value))
        elif name == "nav_value":
            if not re.fullmatch(r"-?\d+(\.\d+)?", value):
                return "invalid", None
            out.append(float(value))
        else:
            out.append(value)
    return "valid", out


@pytest.fixture(scope="module")
def csv_expected(sf001):
    lines = pd.read_parquet(f"{sf001}/panel_csv_rows.parquet")
    kinds, valid = {}, []
    for row in lines.itertuples(index=False):
        kind, values = _brute_force(row.line)
        counts = kinds.setdefault(row.source_file, {"header": 0, "empty": 0, "valid": 0, "invalid": 0})
        counts[kind] += 1
        if kind == "valid":
            valid.append((row.source_file, int(row.line_number), *values))
    return kinds, valid


def test_csv_rows_match_brute_force(spark, sf001, csv_expected):
    _, valid = csv_expected
    lines = csv_lines.read_csv_lines(spark, f"{sf001}/panel_csv_rows.parquet")
    got = csv_lines.typed_rows(csv_lines.classify_lines(lines)).collect()
    ok, msg = rows_match(got, valid)
    assert ok, msg


def test_csv_load_report_adds_up(spark, sf001, csv_expected):
    kinds, _ = csv_expected
    lines = csv_lines.read_csv_lines(spark, f"{sf001}/panel_csv_rows.parquet")
    report = {r.source_file: r for r in csv_lines.load_report(csv_lines.classify_lines(lines)).collect()}
    for name, counts in kinds.items():
        r = report[name]
        assert (r.header_lines, r.empty_lines, r.valid_lines, r.invalid_lines) == (
            counts["header"], counts["empty"], counts["valid"], counts["invalid"])
        assert r.header_lines + r.empty_lines + r.valid_lines + r.invalid_lines == r.lines


def test_csv_odd_lines(spark):
    # Made-up export lines covering the quarantine rules.
    header = ",".join(PANEL_COLUMNS)
    good = 'INV1,SC1,"Fund, Growth ""A""",Large Cap,1-7-2023,1,1000,Paid,10.5,,Tier 1,Salaried,0,'
    lines = [
        ("f.csv", 1, "\ufeff" + header + "\r"),
        ("f.csv", 2, good + "\r"),
        ("f.csv", 3, ""),
        ("f.csv", 4, good.replace("1-7-2023", "31-02-2024")),
        ("f.csv", 5, good.replace(",1000,", ",1,000,")),
        ("f.csv", 6, good.replace(",1000,", ", 1500 ,")),
        ("f.csv", 7, "INV1,SC1,short"),
        ("f.csv", 8, header),
        ("f.csv", 9, good.replace("1-7-2023", "2024-03-01")),
        ("f.csv", 10, good.replace(",1000,", ",99999999999,")),
    ]
    df = spark.createDataFrame(lines, "source_file string, line_number bigint, line string")
    classified = csv_lines.classify_lines(df)
    kinds = {r.line_number: r.kind for r in classified.collect()}
    assert kinds == {1: "header", 2: "valid", 3: "empty", 4: "invalid", 5: "invalid", 6: "invalid", 7: "invalid", 8: "header", 9: "invalid", 10: "invalid"}
    row = csv_lines.typed_rows(classified).first()
    assert row.scheme_name == 'Fund, Growth "A"' and row.month_date == dt.date(2023, 7, 1) and row.age is None
    assert row.discontinuation_date is None and row.discontinued == 0


def test_read_panel_csv_day_first(spark):
    folder = tempfile.mkdtemp(prefix="run-csv-")
    with open(f"{folder}/p.csv", "w") as fh:
        fh.write(",".join(PANEL_COLUMNS) + "\n")
        for day in ("01-12-2023", "01-01-2024", "1-2-2024"):
            fh.write(f"INV1,SC1,S,Cat,{day},1,1000,Paid,1.0,30,Tier 1,Salaried,0,\n")
    got = [r.month_date for r in csv_lines.read_panel_csv(spark, folder).orderBy("month_date").collect()]
    assert got == [dt.date(2023, 12, 1), dt.date(2024, 1, 1), dt.date(2024, 2, 1)]


def test_load_panel_table_round_trip(spark, odd):
    panel = load_panel(spark, odd)
    loaded = tables.load_panel_table(panel, table="panel_test", database="lapsewise_test", location=scratch_path(spark, "wh"))
    assert loaded.schema.simpleString() == panel.schema.simpleString()
    ok, msg = rows_match(loaded.collect(), panel.collect())
    assert ok, msg


def test_scan_panel_table_prunes_and_filters(spark, odd):
    panel = load_panel(spark, odd)
    name = "lapsewise_test.panel_scan"
    tables.load_panel_table(panel, table="panel_scan", database="lapsewise_test", location=scratch_path(spark, "wh"))
    lo, hi = dt.date(2024, 1, 1), dt.date(2024, 6, 1)
    scan = tables.scan_panel_table(spark, name, ("investor_id", "month_date", "payment_status"), lo, hi)
    want = panel.filter(F.col("month_date").between(lo, hi)).select("investor_id", "month_date", "payment_status")
    ok, msg = rows_match(scan.collect(), want.collect())
    assert ok, msg
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "month_date" in plan.split("PushedFilters")[1].split("]")[0]
    assert "ReadSchema: struct<investor_id:string,month_date:date,payment_status:string>" in plan


def test_upsert_any_cut_repeat_and_restart(spark, odd):
    feed = read_feed(spark, odd)
    want = load_panel(spark, odd).collect()
    path = scratch_path(spark, "upsert")
    batches = tables.arrival_batches(feed, "quarter")
    half = len(batches) // 2
    for batch_id, batch in batches[:half]:
        tables.merge_feed_batch(batch, path, batch_id)
    # A stopped batch merged again changes nothing.
    tables.merge_feed_batch(batches[half - 1][1], path, batches[half - 1][0])
    # A restart merges only the batches not in the merge log.
    got = tables.upsert_feed(feed, path, "quarter").collect()
    assert len(tables.committed_batches(spark, path)) == len(batches)
    ok, msg = rows_match(got, want)
    assert ok, msg


def test_upsert_daily_cut(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = tables.upsert_feed(read_feed(spark, folder), scratch_path(spark, "upsert-month"), "month").collect()
    ok, msg = rows_match(got, load_panel(spark, folder).collect())
    assert ok, msg


def test_export_manifest_counts(spark, sf001):
    panel = load_panel(spark, sf001)
    tables_out = {"preview": panel.limit(3), "kpis": panel.agg(F.count("*").alias("n")), "series": panel.groupBy("sebi_category").agg(F.collect_list("month_date").alias("m"))}
    manifest = {r.table_name: r.rows for r in export.export_tables(spark, tables_out, scratch_path(spark, "export"), "csv").collect()}
    assert manifest == {"preview": 3, "kpis": 1, "series": 10}


def test_latest_by_key_orders_nulls_like_a_window(spark):
    rows = spark.createDataFrame(
        [("a", 1, "x"), ("a", None, "y"), ("a", 3, "z"), ("b", None, "p"), ("c", 2, "q"), ("c", None, "r")],
        "k string, v int, payload string",
    )
    latest = {r.k: (r.v, r.payload) for r in tables.latest_by_key(rows, ["k"], "v").collect()}
    earliest = {r.k: (r.v, r.payload) for r in tables.latest_by_key(rows, ["k"], "v", descending=False).collect()}
    # Descending puts NULLs last, ascending puts them first; a key with only NULLs keeps its row.
    assert latest == {"a": (3, "z"), "b": (None, "p"), "c": (2, "q")}
    assert earliest == {"a": (None, "y"), "b": (None, "p"), "c": (None, "r")}
    assert tables.latest_by_key(rows, ["k"], "v").columns == ["k", "v", "payload"]


def test_profile_history_of_a_hot_investor_matches_brute_force(spark):
    from lapsewise.operators.profiles import VERSION_ATTRIBUTES, investor_profile_history

    # A made-up profile log: investor H changes tier every third update and repeats itself in between.
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    log = []
    for i in range(60):
        tier = f"Tier {1 + (i // 3) % 3}"
        log.append(("H", dt.date(2020, 1, 1), 1990, tier, "Salaried", "OK", None, start + dt.timedelta(days=i)))
    log.append(("H", dt.date(2020, 1, 1), 1990, "Tier 1", "Salaried", "OK", None, start))
    log += [("L", dt.date(2021, 1, 1), 1985, "Tier 2", None, "OK", "l@x", start + dt.timedelta(days=d)) for d in (0, 5)]
    schema = (
        "investor_id string, registered_on date, birth_year int, city_tier string, occupation_type string, "
        "kyc_status string, email string, updated_at timestamp"
    )
    got = [tuple(r) for r in investor_profile_history(spark.createDataFrame(log, schema)).orderBy("investor_id", "valid_from").collect()]

    want = []
    for inv in ("H", "L"):
        rows = sorted({r for r in log if r[0] == inv}, key=lambda r: r[-1])
        kept = [r for k, r in enumerate(rows) if k == 0 or r[1:7] != rows[k - 1][1:7]]
        for k, r in enumerate(kept):
            to = kept[k + 1][-1].replace(tzinfo=None) if k + 1 < len(kept) else None
            want.append((inv, r[-1].replace(tzinfo=None), to, to is None, *r[1:7]))
    assert len(VERSION_ATTRIBUTES) == 6
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert [g[4:] for g in got] == [w[4:] for w in want]


def test_csv_lines_of_any_length(spark):
    from lapsewise.sources.csv_lines import split_fields

    long = "x" * 2_000_000
    lines = [f'a,"{long}",c', "," * 100_000, f'a,"{long}', 'a,"b ""c"", d",', 'a,b"c', '"a"b,c', '"",""""', ""]
    got = [r[0] for r in spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string").orderBy("i").select(split_fields(F.col("line"))).collect()]
    assert got == [["a", long, "c"], [""] * 100_001, None, ["a", 'b "c", d', ""], None, None, ["", '"'], [""]]
