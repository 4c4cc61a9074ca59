"""Exact rounding of ratios, halves away from zero."""

from __future__ import annotations

from pyspark.sql import functions as F

from lapsewise.functions.exprs import pct, round_ratio


def test_pct_edge_cases(spark):
    df = spark.createDataFrame([(1, 32), (23, 160), (23, 4000), (1, 0), (0, 7)], "n long, d long")
    got = [r[0] for r in df.select(pct(F.col("n"), F.col("d"))).collect()]
    assert got == [3.13, 14.38, 0.58, None, 0.0]


def test_pct_exhaustive_against_integers(spark):
    rows = [(n, d) for d in range(1, 161) for n in range(0, d + 1)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = df.select("n", "d", pct(F.col("n"), F.col("d")).alias("p")).collect()
    for r in got:
        q = (20000 * r["n"] + r["d"]) // (2 * r["d"])
        assert r["p"] == q / 100, (r["n"], r["d"], r["p"])


def test_signed_rounding_never_negative_zero(spark):
    df = spark.createDataFrame([(-1, 1000), (-5, 1000), (-7, 3), (7, -3)], "n long, d long")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [0.0, -0.01, -2.33, -2.33]
    assert str(got[0]) == "0.0"


def test_wide_rounding_of_large_sums(spark):
    df = spark.createDataFrame([(5_000_000_000_000_000, 7_000_000_000_000_001)], "n long, d long")
    got = df.select(pct(F.col("n"), F.col("d"), wide=True)).first()[0]
    assert got == 71.43
