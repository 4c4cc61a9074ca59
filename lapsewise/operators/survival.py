"""Survival by tenure, tests between segments and calendar-month lapse rates on rule-labelled histories."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.exprs import pct, ticket_band
from lapsewise.operators.common import INVESTOR, MONTH


def tenure_survival_curve(labelled: DataFrame) -> DataFrame:
    """Kaplan-Meier curve over tenure: plans still running at the window end are censored.

    Durations and events are reduced to counts per duration (one row per
    tenure); at-risk counts are suffix sums and survival the running product
    of (1 - hazard), folded in tenure order over that small table.
    """
    per = labelled.groupBy(INVESTOR).agg(F.count(F.lit(1)).alias("d"), F.max("discontinued").alias("event"))
    by_d = per.groupBy("d").agg(F.count(F.lit(1)).alias("ended"), F.count_if(F.col("event") == 1).alias("lapsed"))
    top = by_d.agg(F.max("d").alias("top")).filter(F.col("top").isNotNull())
    grid = top.select(F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("top"))).alias("d"))
    filled = grid.join(by_d, "d", "left").fillna(0, ["ended", "lapsed"])
    whole = Window.orderBy(F.desc("d")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = F.sum("ended").over(whole)
    staged = filled.withColumn("at_risk", at_risk.cast("bigint")).withColumn("hazard", F.col("lapsed") / F.col("at_risk"))
    upto = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    factors = F.collect_list(F.lit(1.0) - F.col("hazard")).over(upto)
    survival = F.aggregate(factors, F.lit(1.0), lambda acc, x: acc * x)
    return staged.select(
        F.col("d").cast("int").alias("tenure"),
        "at_risk",
        F.col("lapsed").cast("bigint").alias("lapses"),
        "hazard",
        survival.alias("survival"),
    ).orderBy("tenure")


def monthly_lapse_rate(labelled: DataFrame) -> DataFrame:
    """Plans lapsing in each calendar month against plans with an instalment that month."""
    per = labelled.groupBy(MONTH, INVESTOR).agg(F.max(F.col("discontinuation_date") == F.col(MONTH)).alias("_lapse"))
    return (
        per.groupBy(MONTH)
        .agg(F.count(F.lit(1)).alias("active_investors"), F.count_if(F.col("_lapse")).alias("lapses"))
        .withColumn("lapse_rate_pct", pct(F.col("lapses"), F.col("active_investors")))
    )


def chi_square_tail(x: float, degrees: int) -> float:
    """Chance that a chi-square variable with so many degrees of freedom exceeds ``x``."""
    half = x / 2
    if degrees % 2:
        total, term, first = math.erfc(math.sqrt(half)), math.exp(-half) * math.sqrt(half) / math.gamma(1.5), 1.5
    else:
        total, term, first = 0.0, math.exp(-half), 1.0
    for i in range(degrees // 2):
        total += term
        term *= half / (first + i)
    return total


def log_rank(ended: np.ndarray, lapsed: np.ndarray) -> tuple[int, float | None, float | None]:
    """The log-rank test of several groups: groups compared, chi-square and the chance of a larger value.

    Both arrays have a row per group and a column per duration, shortest first:
    how many histories end there, and how many of these in a lapse.
    """
    at_risk = np.cumsum(ended[:, ::-1], axis=1)[:, ::-1]
    times = np.flatnonzero(lapsed.sum(axis=0))
    if not len(times):
        return 0, None, None
    present = at_risk[:, times[0]] > 0
    at_risk, lapsed = at_risk[present][:, times].astype(float), lapsed[present][:, times].astype(float)
    everyone, lapses = at_risk.sum(axis=0), lapsed.sum(axis=0)
    share = at_risk / everyone
    surplus = (lapsed - lapses * share).sum(axis=1)[:-1]
    spread = lapses * (everyone - lapses) / np.maximum(everyone - 1, 1)
    covariance = (np.diag((spread * share).sum(axis=1)) - (spread * share) @ share.T)[:-1, :-1]
    if not covariance.any():
        return len(share), None, None
    chi_square = float(surplus @ np.linalg.pinv(covariance, hermitian=True) @ surplus)
    return len(share), chi_square, round(chi_square_tail(max(0.0, chi_square), len(share) - 1), 6)


def segment_survival_test(labelled: DataFrame) -> DataFrame:
    """Whether plans of different categories, tiers, ticket bands and occupations lapse at different speeds.

    One log-rank test per attribute.  An investor belongs to the value on their
    earliest row; those without one are left out.  Spark shrinks the histories to
    counts per attribute, value and duration, so the test itself, which needs a
    matrix inverse, sees only some hundred numbers.
    """
    attributes = {"sebi_category": F.col("sebi_category"), "city_tier": F.col("city_tier"), "sip_band": ticket_band("sip_amount"), "occupation_type": F.col("occupation_type")}
    first = F.min_by(F.struct(*[c.alias(name) for name, c in attributes.items()]), MONTH)
    people = labelled.groupBy(INVESTOR).agg(F.count("*").alias("duration"), F.max("discontinued").alias("lapsed"), first.alias("first"))
    pairs = F.array(*[F.struct(F.lit(name).alias("attribute"), F.col(f"first.{name}").alias("value")) for name in attributes])
    counts = (
        people.select("duration", "lapsed", F.explode(pairs).alias("a"))
        .groupBy("a.attribute", "a.value", "duration")
        .agg(F.count("*").alias("ended"), F.sum("lapsed").alias("lapsed"))
    )

    def test(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        known = found[found["value"].notna()]
        tables = [known.pivot(index="value", columns="duration", values=c).fillna(0).to_numpy() for c in ("ended", "lapsed")]
        groups, chi_square, p_value = log_rank(*tables)
        return pd.DataFrame([[key[0], known["ended"].sum(), known["lapsed"].sum(), groups, chi_square, p_value]])

    return counts.groupBy("attribute").applyInPandas(test, "attribute string, investors long, lapses long, groups long, chi_square double, p_value double")
