"""Histograms, density curves and descriptive statistics."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.operators.common import lapse_rows
from lapsewise.operators.streaks import missed_streaks


def lapse_tenures(panel: DataFrame) -> DataFrame:
    """Column ``value``: tenure_months of every lapse row."""
    return lapse_rows(panel).select(F.col("tenure_months").alias("value"))


def describe_column(values: DataFrame, column: str = "value") -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles, as one row.

    ``percentile`` is exact and interpolates linearly at q(n - 1), like the
    quantiles of a data-frame ``describe``; it keeps one counter per distinct
    value, which stays small for tenures and streak lengths.
    """
    c = F.col(column).cast("double")
    return values.agg(
        F.count(c).alias("count"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("std"),
        F.min(c).alias("min"),
        F.percentile(c, 0.25).alias("p25"),
        F.percentile(c, 0.5).alias("p50"),
        F.percentile(c, 0.75).alias("p75"),
        F.max(c).alias("max"),
    )


def value_counts(values: DataFrame, column: str = "value") -> DataFrame:
    """Distinct values with their counts: the compact input of histograms and densities."""
    return values.groupBy(F.col(column).alias("x")).agg(F.count(F.lit(1)).alias("c"))


def equal_width_histogram(values: DataFrame, bins: int = 20, column: str = "value") -> DataFrame:
    """Equal-width bins from the smallest to the largest value, the last bin closed; empty bins kept.

    Values are first reduced to distinct values and counts.  The bin of x is
    ``least((bins * (x - a)) div (b - a), bins - 1)`` in integers; when a = b
    there is one bin.  The bin list is generated from the one-row bounds with
    ``sequence``, so no join against a range table is needed.
    """
    counts = value_counts(values, column).filter(F.col("x").isNotNull())
    whole = Window.partitionBy()
    framed = counts.withColumn("a", F.min("x").over(whole)).withColumn("b", F.max("x").over(whole))
    width = F.col("b") - F.col("a")
    nbins = F.when(width > 0, F.lit(bins)).otherwise(F.lit(1))
    binned = framed.withColumn(
        "bin",
        F.when(width > 0, F.least(F.call_function("div", F.lit(bins) * (F.col("x") - F.col("a")), width), F.lit(bins - 1))).otherwise(
            F.lit(0)
        ).cast("int"),
    )
    per_bin = binned.groupBy("bin").agg(F.sum("c").alias("investor_count"))
    bounds = framed.agg(F.min("a").alias("a"), F.max("b").alias("b")).filter(F.col("a").isNotNull())
    grid = bounds.select("a", "b", F.explode(F.sequence(F.lit(0), nbins - F.lit(1))).alias("bin"))
    span = (F.col("b") - F.col("a")).cast("double")
    return (
        grid.join(per_bin, "bin", "left")
        .select(
            F.col("bin").cast("int"),
            (F.col("a") + F.col("bin") * span / F.lit(float(bins))).cast("double").alias("bin_start"),
            (F.col("a") + (F.col("bin") + 1) * span / F.lit(float(bins))).cast("double").alias("bin_end"),
            F.coalesce(F.col("investor_count"), F.lit(0)).cast("bigint").alias("investor_count"),
        )
        .orderBy("bin")
    )


def gaussian_density(values: DataFrame, points: int = 200, bins: int = 20, column: str = "value") -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced points, with Scott's bandwidth s n^(-1/5).

    Each distinct value and its count generates its contribution to every grid
    point with ``explode(sequence(...))``; the contributions are summed per
    point.  ``scaled_count`` is density x n x (b - a) / bins, matching a
    histogram of ``bins`` bins.  No rows when n < 2 or the deviation is 0.
    """
    counts = value_counts(values, column).filter(F.col("x").isNotNull())
    whole = Window.partitionBy()
    n = F.sum("c").over(whole)
    sum_x = F.sum(F.col("c") * F.col("x")).over(whole)
    dev2 = F.sum(F.col("c") * (F.col("x") - F.col("_mean")) * (F.col("x") - F.col("_mean"))).over(whole)
    stats = (
        counts.withColumn("n", n)
        .withColumn("a", F.min("x").over(whole))
        .withColumn("b", F.max("x").over(whole))
        .withColumn("_mean", sum_x / F.col("n"))
        .withColumn("s", F.sqrt(dev2 / (F.col("n") - F.lit(1))))
    )
    usable = stats.filter((F.col("n") >= 2) & (F.col("s") > 0))
    h = F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    grid = usable.withColumn("h", h).select(
        "x", "c", "n", "a", "b", "h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    )
    tenure = F.col("a") + F.col("point") * (F.col("b") - F.col("a")) / F.lit(float(points - 1))
    z = (F.col("tenure") - F.col("x")) / F.col("h")
    contrib = F.col("c") * F.exp(-(z * z) / F.lit(2.0)) / F.lit(math.sqrt(2 * math.pi))
    summed = (
        grid.withColumn("tenure", tenure)
        .groupBy("point", "tenure", "n", "a", "b", "h")
        .agg(F.sum(contrib).alias("_k"))
        .withColumn("density", F.col("_k") / (F.col("n") * F.col("h")))
    )
    return summed.select(
        F.col("point").cast("int"),
        F.col("tenure").cast("double"),
        F.round("density", 6).alias("density"),
        F.round(F.col("density") * F.col("n") * (F.col("b") - F.col("a")) / F.lit(float(bins)), 6).alias("scaled_count"),
    ).orderBy("point")


def lapse_tenure_histogram(panel: DataFrame, bins: int = 20) -> DataFrame:
    return equal_width_histogram(lapse_tenures(panel), bins)


def lapse_tenure_density(panel: DataFrame, points: int = 200) -> DataFrame:
    return gaussian_density(lapse_tenures(panel), points)


def lapse_tenure_summary(panel: DataFrame) -> DataFrame:
    return describe_column(lapse_tenures(panel))


def streak_lengths(panel: DataFrame, min_length: int = 3) -> DataFrame:
    return missed_streaks(panel, min_length).select(F.col("consecutive_missed_count").alias("value"))


def streak_length_histogram(panel: DataFrame, min_length: int = 3) -> DataFrame:
    """Qualifying streaks per length, zero-filled from ``min_length`` to the longest."""
    counts = value_counts(streak_lengths(panel, min_length))
    top = counts.agg(F.max("x").alias("top")).filter(F.col("top").isNotNull())
    grid = top.select(F.explode(F.sequence(F.lit(min_length).cast("bigint"), F.col("top"))).alias("x"))
    return (
        grid.join(counts, "x", "left")
        .select(F.col("x").cast("bigint").alias("streak_length"), F.coalesce(F.col("c"), F.lit(0)).cast("bigint").alias("streak_count"))
        .orderBy("streak_length")
    )


def streak_length_summary(panel: DataFrame, min_length: int = 3) -> DataFrame:
    return describe_column(streak_lengths(panel, min_length))
