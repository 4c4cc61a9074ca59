"""Refreshes that save many tables: their contents equal the same analyses run directly."""

from __future__ import annotations

import datetime as dt

import pytest

from lapsewise.operators import explore
from lapsewise.plans import reports
from lapsewise.schema import FEED_COLUMNS, FEED_SCHEMA
from lapsewise.session import scratch_path
from lapsewise.sources.feed import clean_panel, load_panel
from tests.compare_rows import rows_match
from tests.hand_panel import hand_feed, hand_rows

BUILDERS = {
    "churn_sql_report": reports.sql_script_tables,
    "eda_chart_tables": reports.notebook_tables,
    "dashboard_refresh": reports.dashboard_tables,
    "excel_pivot_refresh": reports.spreadsheet_tables,
}


@pytest.mark.parametrize("name", BUILDERS)
def test_saved_tables_equal_direct_results(spark, data_root, name):
    folder = f"{data_root}/sf0.001"
    before = {d.name for d in spark.catalog.listDatabases()}
    manifest = {r.table_name: r for r in getattr(reports, name)(spark, folder).collect()}
    direct = BUILDERS[name](load_panel(spark, folder))
    assert set(manifest) == set(direct)
    for table, wanted in direct.items():
        saved = spark.read.parquet(manifest[table].path).collect()
        ok, difference = rows_match(saved, wanted.collect())
        assert ok and len(saved) == manifest[table].rows, (table, difference)
    assert {d.name for d in spark.catalog.listDatabases()} == before


def test_exported_files_equal_direct_results(spark, data_root):
    """CSV holds text, which is read back as the analyses' types."""
    folder = f"{data_root}/sf0.001"
    manifest = {r.table_name: r for r in reports.export_result_tables(spark, folder).collect()}
    panel = load_panel(spark, folder)
    for build in BUILDERS.values():
        for table, wanted in build(panel).items():
            saved = spark.read.option("header", True).csv(manifest[table].path)
            assert saved.columns == wanted.columns
            plain = {c: kind for c, kind in wanted.dtypes if not kind.startswith(("array", "struct"))}
            ok, difference = rows_match(saved.select(*[saved[c].cast(kind) for c, kind in plain.items()]).collect(), wanted.select(*plain).collect())
            assert ok, (table, difference)


def test_published_slices_replace_each_other(spark):
    """B pays from January, D from February; the second slice leaves nothing of the first."""
    panel = clean_panel(hand_feed(spark))
    folder, day = scratch_path(spark, "published"), lambda m: dt.date(2024, m, 1)
    first = reports.refresh_slice(panel, "board_test", folder, cohorts=[day(1)], categories=["Equity"])
    assert {r.investor_id for r in first.collect()} == {"A", "B", "C"}
    for _ in range(2):
        second = reports.refresh_slice(panel.filter("investor_id != 'D' OR month_date != '2024-03-01'"), "board_test", folder, cohorts=[day(2)], city_tiers=["Tier 3"])
        assert {(r.investor_id, r.cohort_month, r.final_tenure, r.total_missed) for r in second.collect()} == {("D", day(2), 7, 3), ("G", day(2), 4, 3)}
        assert tuple(spark.table("board_test.churn_kpis").first()) == (2, 2, 0, 100.0)
        assert {t.name for t in spark.catalog.listTables("board_test") if not t.isTemporary} == set(reports.dashboard_tables(panel))
    spark.sql("DROP DATABASE board_test CASCADE")


def test_slice_keeps_cohorts_of_the_whole_panel(spark):
    """An amount change made up for the test moves E to another tier in May; the cohort stays January."""
    panel = clean_panel(hand_feed(spark)).filter("investor_id = 'E'")
    moved = panel.selectExpr(*[f"CASE WHEN month_date >= '2024-05-01' THEN 'Tier 1' ELSE city_tier END AS {c}" if c == "city_tier" else c for c in panel.columns])
    detail = reports.refresh_slice(moved, "moved_test", scratch_path(spark, "published"), city_tiers=["Tier 1"]).first()
    assert (detail.cohort_month, detail.total_paid) == (dt.date(2024, 1, 1), 4)
    retention = spark.table("moved_test.cohort_retention_matrix").first()
    assert (retention.cohort_month, retention.month_1) == (dt.date(2024, 1, 1), None)
    assert explore.slice_panel(moved, city_tiers=["Tier 1"]).columns == moved.columns
    spark.sql("DROP DATABASE moved_test CASCADE")


def test_slice_takes_only_what_the_dashboard_shows(spark, monkeypatch):
    """Three deliveries made up for the test lack an investor, a status or an amount."""
    rows = hand_rows()
    blank = {"investor_id": (0, 7), "payment_status": (3,), "sip_amount": (12,)}
    odd = [tuple(None if i in blank.get(c, ()) else v for c, v in zip(FEED_COLUMNS, r)) for i, r in enumerate(rows)]
    panel = clean_panel(spark.createDataFrame(odd + odd[:9], FEED_SCHEMA))
    chosen, build, columns = {"city_tiers": ["Tier 1", "Tier 2"], "categories": ["Equity"]}, reports.dashboard_tables, []
    monkeypatch.setattr(reports, "dashboard_tables", lambda sliced: columns.extend(sliced.columns) or build(sliced))
    reports.refresh_slice(panel, "narrow_test", scratch_path(spark, "published"), **chosen)
    for table, wanted in build(explore.slice_panel(panel, **chosen, keep_cohort=True)).items():
        ok, difference = rows_match(spark.table(f"narrow_test.{table}").collect(), wanted.collect())
        assert ok, (table, difference)
    assert not {"nav_value", "age", "occupation_type", "received_at"} & set(columns)
    spark.sql("DROP DATABASE narrow_test CASCADE")
