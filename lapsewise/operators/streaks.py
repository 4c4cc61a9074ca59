"""Missed-payment runs, miss labels, running reliability and early-warning signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.exprs import MISSED, PAID, bool_to_int, is_missed, is_paid, pct
from lapsewise.operators.common import INVESTOR, MONTH, investor_window, running, with_miss_runs

CONFIRMED_START = "Confirmed Streak Start"
ISOLATED = "Isolated / Recovered Miss"


def streak_groups(panel: DataFrame) -> DataFrame:
    """Numbers each investor's maximal runs of equal missed-ness from 1, paid runs included.

    Adds ``is_missed``, ``prev_missed`` and ``streak_group``.  A missed run begins
    where the run length is one, any other run on the first row or right after a
    missed one; 'PMPMMM' ends in group 4.
    """
    runs = with_miss_runs(panel)
    w = investor_window()
    begins = (F.col("miss_run") == 1) | ((F.col("miss_run") == 0) & ((F.col("_pos") == 1) | (F.col("prev_missed") == 1)))
    return (
        runs.withColumn("is_missed", F.col("_missed"))
        .withColumn("prev_missed", F.lag("_missed").over(w))
        .withColumn("streak_group", F.count_if(begins).over(running(w)))
        .drop("_pos", "_missed", "miss_run")
    )


def missed_streaks(panel: DataFrame, min_length: int = 3) -> DataFrame:
    """Unbroken runs of at least ``min_length`` missed instalments per investor.

    Adjacent rows are consecutive even across a skipped calendar month.  The
    missed rows are kept only after the run numbers are known, so a paid month
    between two misses still separates them.  The grouping by investor and run
    reuses the panel's investor partitioning: no extra shuffle.
    """
    return (
        streak_groups(panel)
        .filter(F.col("is_missed") == 1)
        .groupBy(INVESTOR, "streak_group")
        .agg(
            F.count(F.lit(1)).alias("consecutive_missed_count"),
            F.min(MONTH).alias("streak_start"),
            F.max(MONTH).alias("streak_end"),
        )
        .filter(F.col("consecutive_missed_count") >= min_length)
    )


def label_misses(panel: DataFrame, k: int = 3) -> DataFrame:
    """Labels each missed row: a confirmed streak start when the next ``k - 1`` rows are all missed.

    The look-ahead sees every row, so a later NULL or paid status, or the end of
    the history, makes the miss 'Isolated / Recovered Miss'.  A run of length L
    yields L - k + 1 starts.
    """
    w = investor_window()
    ahead = [F.lead("payment_status", i).over(w) == MISSED for i in range(1, k)]
    confirmed = ahead[0]
    for cond in ahead[1:]:
        confirmed = confirmed & cond
    return (
        panel.withColumn(
            "miss_outcome", F.when(F.coalesce(confirmed, F.lit(False)), F.lit(CONFIRMED_START)).otherwise(F.lit(ISOLATED))
        )
        .filter(F.col("payment_status") == MISSED)
        .select(INVESTOR, MONTH, "tenure_months", "miss_outcome")
    )


def miss_outcomes(panel: DataFrame, k: int = 3) -> DataFrame:
    """Counts of each miss label and their share of all misses.

    The share divides by the total over the at most two label rows, so the
    unpartitioned window runs on two aggregated rows only.
    """
    counts = label_misses(panel, k).groupBy("miss_outcome").agg(F.count(F.lit(1)).alias("occurrence_count"))
    total = F.sum("occurrence_count").over(Window.partitionBy())
    return counts.select("miss_outcome", "occurrence_count", pct(F.col("occurrence_count"), total).alias("pct_of_all_misses"))


def running_reliability(panel: DataFrame) -> DataFrame:
    """Cumulative paid and missed counts per investor, and paid as a share of the given tenure."""
    w = running(investor_window())
    return panel.select(
        INVESTOR,
        MONTH,
        "tenure_months",
        "payment_status",
        F.sum(is_paid()).over(w).cast("bigint").alias("running_paid_count"),
        F.sum(is_missed()).over(w).cast("bigint").alias("running_missed_count"),
    ).withColumn("running_reliability_pct", pct(F.col("running_paid_count"), F.col("tenure_months")))


def at_risk_flag(panel: DataFrame, min_misses: int = 3) -> DataFrame:
    """Flags rows once the investor has ``min_misses`` misses so far, consecutive or not."""
    w = running(investor_window())
    return panel.select(
        INVESTOR, MONTH, "payment_status", F.sum(is_missed()).over(w).cast("bigint").alias("misses_so_far")
    ).withColumn("at_risk_flag", bool_to_int(F.col("misses_so_far") >= min_misses))


def at_risk_summary(flagged: DataFrame) -> DataFrame:
    """Number and share of flagged rows."""
    return flagged.agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(F.col("at_risk_flag") == 1).alias("at_risk_rows")
    ).withColumn("at_risk_pct", pct(F.col("at_risk_rows"), F.col("total_rows")))


def investor_risk_profile(panel: DataFrame, k: int = 3) -> DataFrame:
    """One profile per investor: totals, longest and current miss run, reliability, rule status.

    Run lengths come from one ordered window pass (``with_miss_runs``); the
    per-investor aggregate then reuses the same partitioning.
    """
    runs = with_miss_runs(panel)
    return (
        runs.groupBy(INVESTOR)
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(F.col("payment_status") == PAID).alias("total_paid"),
            F.count_if(F.col("payment_status") == MISSED).alias("total_missed"),
            F.max("miss_run").cast("bigint").alias("longest_miss_run"),
            F.max_by("miss_run", MONTH).cast("bigint").alias("current_miss_run"),
            F.max(MONTH).alias("last_month"),
        )
        .withColumn("reliability_pct", pct(F.col("total_paid"), F.col("total_rows")))
        .withColumn("rule_lapsed", F.col("longest_miss_run") >= k)
        .select(
            INVESTOR,
            "total_rows",
            "total_paid",
            "total_missed",
            "longest_miss_run",
            "current_miss_run",
            "reliability_pct",
            "last_month",
            "rule_lapsed",
        )
    )


def early_warning_watchlist(panel: DataFrame, k: int = 3) -> DataFrame:
    """Investors active in the latest month who are one or two misses short of the lapse rule.

    The latest month is a scalar subquery over the panel, so no value passes
    through the driver.  Attributes come from the investor's row in that month.
    """
    latest = panel.agg(F.max(MONTH)).scalar()
    runs = with_miss_runs(panel)
    per_investor = runs.groupBy(INVESTOR).agg(
        F.max("miss_run").alias("longest"),
        F.max_by(F.struct("miss_run", "scheme_code", "sebi_category", "sip_amount", MONTH), MONTH).alias("last"),
    )
    return per_investor.filter(
        (F.col("last.month_date") == latest)
        & (F.col("longest") < k)
        & (F.col("last.miss_run") >= 1)
        & (F.col("last.miss_run") <= k - 1)
    ).select(
        INVESTOR,
        F.col("last.scheme_code").alias("scheme_code"),
        F.col("last.sebi_category").alias("sebi_category"),
        F.col("last.sip_amount").alias("sip_amount"),
        F.col("last.miss_run").cast("bigint").alias("current_miss_run"),
        F.when(F.col("last.miss_run") == 1, F.lit("First miss")).otherwise(F.lit("Final warning")).alias("alert_level"),
    )


def recovery_after_miss_run(panel: DataFrame) -> DataFrame:
    """Per run length, the runs followed by a paid row and the runs that were not."""
    w = investor_window()
    runs = with_miss_runs(panel).withColumn("_next", F.lead("payment_status").over(w))
    ends = runs.filter((F.col("_missed") == 1) & ~F.coalesce(F.col("_next") == MISSED, F.lit(False)))
    return (
        ends.groupBy(F.col("miss_run").cast("bigint").alias("run_length"))
        .agg(
            F.count_if(F.col("_next") == PAID).alias("recovered_runs"),
            F.count_if(~F.coalesce(F.col("_next") == PAID, F.lit(False))).alias("unrecovered_runs"),
        )
        .withColumn("recovery_pct", pct(F.col("recovered_runs"), F.col("recovered_runs") + F.col("unrecovered_runs")))
    )


def amount_at_risk_by_month(panel: DataFrame, k: int = 3) -> DataFrame:
    """Per month, investors whose miss run ending there is exactly one short of the rule, and their amount."""
    at_risk = with_miss_runs(panel).filter(F.col("miss_run") == k - 1)
    return at_risk.groupBy(MONTH).agg(
        F.count(F.lit(1)).alias("at_risk_investors"),
        F.coalesce(F.sum("sip_amount"), F.lit(0)).cast("bigint").alias("amount_at_risk"),
    )


def miss_state_transitions(history: DataFrame, max_state: int = 2) -> DataFrame:
    """Probability of a miss given the number of misses in a row just before, capped at ``max_state``."""
    w = investor_window()
    runs = with_miss_runs(history).withColumn(
        "from_state", F.least(F.coalesce(F.lag("miss_run").over(w), F.lit(0)), F.lit(max_state)).cast("int")
    )
    return (
        runs.filter(F.col("payment_status").isin(PAID, MISSED))
        .groupBy("from_state")
        .agg(F.count(F.lit(1)).alias("transitions"), F.count_if(F.col("payment_status") == MISSED).alias("to_missed"))
        .withColumn("miss_probability", F.col("to_missed") / F.col("transitions"))
    )


def lapse_absorption_probability(transitions: DataFrame, horizon: int = 36) -> DataFrame:
    """Probability of lapsing within h more instalments from each miss state.

    With states 0..2 counting the current miss run and a miss from state 2 being
    the lapse, V(0, s) = 0 and V(h, s) = p_s V(h-1, s+1) + (1 - p_s) V(h-1, 0),
    where V(h-1, 3) is 1.  The recursion is folded with Spark's ``aggregate``
    higher-order function over ``sequence(1, h)``, on the one-row table of the
    three transition probabilities; a state without data has p = 0.
    """
    probs = transitions.agg(
        *[F.coalesce(F.max(F.when(F.col("from_state") == s, F.col("miss_probability"))), F.lit(0.0)).alias(f"p{s}") for s in range(3)]
    )

    def step(acc, _):
        p0, p1, p2 = F.col("p0"), F.col("p1"), F.col("p2")
        return F.struct(
            (p0 * acc["v1"] + (F.lit(1.0) - p0) * acc["v0"]).alias("v0"),
            (p1 * acc["v2"] + (F.lit(1.0) - p1) * acc["v0"]).alias("v1"),
            (p2 * F.lit(1.0) + (F.lit(1.0) - p2) * acc["v0"]).alias("v2"),
        )

    zero = F.struct(F.lit(0.0).alias("v0"), F.lit(0.0).alias("v1"), F.lit(0.0).alias("v2"))
    grid = probs.select("p0", "p1", "p2", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    folded = grid.withColumn("v", F.aggregate(F.sequence(F.lit(1), F.col("horizon")), zero, step))
    return folded.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(s).alias("from_state"), F.col(f"v.v{s}").alias("lapse_probability")) for s in range(3)]
            )
        ).alias("e"),
        "horizon",
    ).select(F.col("e.from_state").alias("from_state"), F.col("horizon").cast("int"), F.col("e.lapse_probability"))


def first_miss_conversion(labelled: DataFrame) -> DataFrame:
    """Of investors whose first miss comes at a given tenure, the share who lapse."""
    first = (
        labelled.groupBy(INVESTOR)
        .agg(
            F.min(F.when(F.col("payment_status") == MISSED, F.col("tenure_months"))).alias("first_miss_tenure"),
            F.max("discontinued").alias("lapsed"),
        )
        .filter(F.col("first_miss_tenure").isNotNull())
    )
    return (
        first.groupBy("first_miss_tenure")
        .agg(F.count(F.lit(1)).alias("investors"), F.count_if(F.col("lapsed") == 1).alias("lapsed"))
        .withColumn("conversion_pct", pct(F.col("lapsed"), F.col("investors")))
    )
