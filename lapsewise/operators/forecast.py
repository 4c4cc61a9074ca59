"""Expected plans and collections of the coming months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.exprs import MISSED, PAID
from lapsewise.operators.common import MONTH, investor_window, with_miss_runs

#: Misses in a row before the next instalment; one more miss than the last ends a plan.
STATES = (0, 1, 2)


def inflow_forecast(labelled: DataFrame, end: Column, months: int = 12) -> DataFrame:
    """Per category and coming month: plans still running, the amount due and the amount collected.

    Plans are those with a row in the month ``end`` and no lapse.  They go on missing
    instalments as often as rows of their category did so far after as many misses in
    a row.  One aggregate per category holds both these chances and the plans and
    amounts in each state, and the months are folded over that small table.
    """
    before = F.least(F.coalesce(F.lag("miss_run").over(investor_window()), F.lit(0)), F.lit(STATES[-1]))
    rows = with_miss_runs(labelled).withColumn("before", before)
    known, missed = F.col("payment_status").isin(PAID, MISSED), F.col("payment_status") == MISSED
    running = (F.col(MONTH) == end) & (F.col("discontinued") == 0)
    chance = [F.coalesce(F.try_divide(F.count_if(missed & (F.col("before") == s)), F.count_if(known & (F.col("before") == s))), F.lit(0.0)) for s in STATES]
    plans = [F.count_if(running & (F.col("miss_run") == s)).cast("double") for s in STATES]
    amount = F.coalesce(F.col("sip_amount"), F.lit(0))
    amounts = [F.coalesce(F.sum(F.when(running & (F.col("miss_run") == s), amount)), F.lit(0)).cast("double") for s in STATES]
    categories = rows.groupBy("sebi_category").agg(
        F.array(*chance).alias("p"), F.array(*plans).alias("plans"), F.array(*amounts).alias("amounts"), F.count_if(running).alias("n")
    )

    paid = lambda v: sum(((1 - F.col("p")[s]) * v[s] for s in STATES[1:]), (1 - F.col("p")[0]) * v[0])
    following = lambda v: F.array(paid(v), *[F.col("p")[s] * v[s] for s in STATES[:-1]])
    total = lambda v: v[0] + v[1] + v[2]
    at = lambda v: F.aggregate(F.sequence(F.lit(1), F.lit(months)), F.col(v), lambda acc, i: F.when(i < F.col("ahead"), following(acc)).otherwise(acc))
    return (
        categories.filter("n > 0")
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(months))).alias("ahead"))
        .select("sebi_category", F.add_months(end, F.col("ahead")).alias("forecast_month"), "p", at("plans").alias("plans"), at("amounts").alias("amounts"))
        .select(
            "sebi_category",
            "forecast_month",
            total(following(F.col("plans"))).alias("running_plans"),
            total(F.col("amounts")).alias("due_amount"),
            paid(F.col("amounts")).alias("collected_amount"),
        )
        .orderBy("sebi_category", "forecast_month")
    )
