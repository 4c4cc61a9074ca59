"""Slicing, previews, sampling and approximate statistics for exploration at scale."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.operators.common import INVESTOR, MONTH, lapse_rows


def slice_panel(
    panel: DataFrame,
    cohorts: Iterable | None = None,
    city_tiers: Iterable[str] | None = None,
    categories: Iterable[str] | None = None,
    keep_cohort: bool = False,
) -> DataFrame:
    """Restricts the panel as dashboard slicers do; ``None`` means no restriction.

    The cohort is each investor's earliest month in the whole panel, computed
    before any filter, so slicing never shortens a history.  NULL never matches.
    With ``keep_cohort`` it stays as ``cohort_month``, for analyses of the slice.

    Rows of other tiers and categories only count for the cohort, so all but their
    investor and month is blanked before the rows of an investor are brought together.
    """
    cond = F.lit(True)
    if city_tiers is not None:
        cond = cond & F.col("city_tier").isin(list(city_tiers))
    if categories is not None:
        cond = cond & F.col("sebi_category").isin(list(categories))
    marked = panel.withColumn("_fits", F.coalesce(cond, F.lit(False)))
    kept = [F.col(c) if c in (INVESTOR, MONTH) else F.when(F.col("_fits"), F.col(c)).alias(c) for c in panel.columns]
    staged = marked.select(*kept, "_fits").withColumn("_cohort", F.min(MONTH).over(Window.partitionBy(INVESTOR)))
    sliced = staged.filter("_fits").drop("_fits")
    if cohorts is not None:
        sliced = sliced.filter(F.col("_cohort").isin(list(cohorts)))
    return sliced.withColumnRenamed("_cohort", "cohort_month") if keep_cohort else sliced.drop("_cohort")


def preview_panel(panel: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in investor and month order; the sort makes it repeatable.

    Spark plans this as a distributed top-k (each task keeps its n best rows).
    """
    return panel.orderBy(INVESTOR, MONTH).limit(n)


def stratified_investor_sample(panel: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """About ``fraction`` of the investors of every stratum, each with their whole history.

    The stratum is the category of the investor's earliest row.  Whether an
    investor is drawn depends only on a 64-bit hash of (investor, seed), so every
    stratum is sampled at the same rate, histories stay whole, the same seed
    gives the same sample, and no stratum is ever gathered in one task.
    """
    return panel.filter(investor_draw(seed) < fraction).select(
        INVESTOR, "sebi_category", MONTH, "payment_status", "sip_amount", "discontinued"
    )


def investor_draw(seed: int = 42) -> Column:
    """A uniform number in [0, 1) fixed by the investor and the seed."""
    buckets = 1 << 30
    return F.pmod(F.xxhash64(F.col(INVESTOR), F.lit(seed)), F.lit(buckets)) / F.lit(float(buckets))


def approx_investors_by_scheme(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct investors per scheme; sketches merge map-side."""
    return feed.groupBy("scheme_code").agg(F.approx_count_distinct(INVESTOR, rsd).cast("double").alias("approx_investors"))


# Quantiles reported for tenure at lapse and for ticket sizes.
LAPSE_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)
TICKET_QUANTILES = (0.25, 0.5, 0.75)


def _exploded(df: DataFrame, keys: list[str], value: str, qs: tuple[float, ...], accuracy: int) -> DataFrame:
    est = F.percentile_approx(F.col(value), list(qs), accuracy)
    agg = df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(est.alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("value"))
    return agg.select(*keys, F.explode(pairs).alias("_p")).select(
        *keys, F.col("_p.q").cast("double").alias("q"), F.col("_p.value").cast("int").alias("value")
    )


def approx_lapse_tenure_quantiles(panel: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of tenure at lapse; rank error at most 1/accuracy."""
    return _exploded(lapse_rows(panel), [], "tenure_months", LAPSE_QUANTILES, accuracy)


def approx_ticket_size_quantiles(panel: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of the monthly amount per category, over rows."""
    return _exploded(panel, ["sebi_category"], "sip_amount", TICKET_QUANTILES, accuracy)
