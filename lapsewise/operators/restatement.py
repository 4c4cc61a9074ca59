"""How late and corrected payments change lapse counts that were reported before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.exprs import is_missed, normalize_status
from lapsewise.operators.common import INVESTOR, MONTH


def _lapse_month(deliveries: Column, known_by: Column | None, k: int) -> Column:
    """The month whose row first completes ``k`` adjacent misses, going by deliveries known by a month.

    ``deliveries`` are ordered by instalment month and then arrival.  A later delivery
    for the same month takes the place of the earlier one, so the state keeps the
    run and lapse from before the month (``run0``, ``lapse0``) beside those after it.
    """
    none = F.lit(None).cast("date")
    fields = ("month", "run0", "lapse0", "run", "lapse")
    state = lambda *values: F.struct(*[v.alias(n) for n, v in zip(fields, values)])

    def step(s: Column, d: Column) -> Column:
        again = s["month"].eqNullSafe(d["month"])
        run0, lapse0 = F.when(again, s["run0"]).otherwise(s["run"]), F.when(again, s["lapse0"]).otherwise(s["lapse"])
        run = F.when(d["missed"] == 1, run0 + 1).otherwise(0)
        after = state(d["month"], run0, lapse0, run, F.coalesce(lapse0, F.when(run == k, d["month"])))
        return after if known_by is None else F.when(d["arrived"] <= known_by, after).otherwise(s)

    return F.aggregate(deliveries, state(none, F.lit(0), none, F.lit(0), none), step, lambda s: s["lapse"])


def lapse_restatement_report(feed: DataFrame, k: int = 3) -> DataFrame:
    """Lapses of each month as first reported at its end, and as known from all deliveries.

    A report at the end of a month knows the rows that arrived before the next one
    began (UTC).  ``withdrawn_lapses`` were reported and then proved wrong,
    ``added_lapses`` came to light later.  Every calendar month of the feed has a row.

    The feed is read once for all reports: an investor's deliveries shrink to the last
    one for each instalment month and month of arrival, and one ordered list of these
    answers what any report would have said.  Only months with a row of the investor
    can be their lapse month.
    """
    arrived = F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int")), "month")
    missed = is_missed(normalize_status("payment_status"))
    last = feed.groupBy(INVESTOR, MONTH, arrived.alias("arrived")).agg(F.max_by(missed, "received_at").alias("missed"))
    people = (
        last.groupBy(INVESTOR)
        .agg(F.sort_array(F.collect_list(F.struct(F.col(MONTH).alias("month"), "arrived", "missed"))).alias("deliveries"), F.sum("missed").alias("misses"))
        .filter(F.col("misses") >= k)
    )
    deliveries = F.col("deliveries")
    months = F.array_distinct(F.transform(deliveries, lambda d: d["month"]))
    reported = F.filter(months, lambda m: _lapse_month(deliveries, m, k).eqNullSafe(m))
    judged = people.select(reported.alias("reported"), _lapse_month(deliveries, None, k).alias("final"))
    both = judged.select(F.explode(F.array_distinct(F.concat("reported", F.array("final")))).alias(MONTH), "reported", "final").filter(F.col(MONTH).isNotNull())
    counts = both.groupBy(MONTH).agg(
        F.count_if(F.array_contains("reported", F.col(MONTH))).alias("reported_lapses"),
        F.count_if(F.col("final").eqNullSafe(F.col(MONTH))).alias("final_lapses"),
        F.count_if(~F.col("final").eqNullSafe(F.col(MONTH))).alias("withdrawn_lapses"),
        F.count_if(~F.array_contains("reported", F.col(MONTH))).alias("added_lapses"),
    )
    bounds = feed.agg(F.min(MONTH).alias("a"), F.max(MONTH).alias("b")).filter("a IS NOT NULL")
    calendar = bounds.select(F.explode(F.sequence(F.trunc("a", "month"), F.trunc("b", "month"), F.expr("INTERVAL 1 MONTH"))).alias(MONTH))
    return calendar.join(counts, MONTH, "left").fillna(0).orderBy(MONTH)
