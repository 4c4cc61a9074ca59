"""Whom to contact, when, and what it may save: triggers, priorities, failed debits and raised amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.exprs import MISSED, PAID, ticket_band
from lapsewise.operators.common import INVESTOR, MONTH, investor_window, with_miss_runs
from lapsewise.operators.lapses import label_lapses

#: Rows before the lapse in which a contact can still help.
NOTICE_ROWS = 6
#: The reason of a debit that failed on the bank's or the mandate's side, not the investor's.
TECHNICAL = "TECHNICAL_DECLINE"


def outreach_trigger_comparison(labelled: DataFrame, notice_rows: int = NOTICE_ROWS) -> DataFrame:
    """Per category and contact trigger: contacts made, lapses reached in time, and how early.

    A lapse is reached by a contact in one of the ``notice_rows`` rows before it.
    Investors count under the category of their first row.  ``labelled`` comes
    from ``label_lapses``, whose tenure is the row's position.  An investor is
    summed up in one row before anything is counted by category.
    """
    triggers = {
        "first_instalment": F.col("tenure_months") == 1,
        "month_10": F.col("tenure_months") == 10,
        "first_miss": F.col("miss_run") == 1,
        "second_miss": F.col("miss_run") == 2,
    }
    before = F.col("last") - F.col("tenure_months")
    in_time = (F.col("discontinued") == 1) & before.between(1, notice_rows)
    per_trigger = [
        F.struct(F.lit(name).alias("trigger"), F.count_if(hit).alias("contacts"), F.max(F.when(hit & in_time, before)).alias("notice"))
        for name, hit in triggers.items()
    ]
    investors = (
        with_miss_runs(labelled)
        .withColumn("last", F.max("tenure_months").over(Window.partitionBy(INVESTOR)))
        .groupBy(INVESTOR)
        .agg(F.min_by("sebi_category", MONTH).alias("sebi_category"), F.max("discontinued").alias("lapsed"), F.array(*per_trigger).alias("found"))
        .select("sebi_category", "lapsed", F.inline("found"))
    )
    reached = F.count("notice")
    return (
        investors.groupBy("sebi_category", "trigger")
        .agg(
            F.sum("contacts").alias("contacts"),
            F.sum("lapsed").cast("long").alias("lapses"),
            reached.alias("lapses_reached"),
            F.try_divide(F.sum("contacts"), reached).alias("contacts_per_lapse"),
            F.avg("notice").alias("mean_notice"),
        )
        .orderBy("sebi_category", "trigger")
    )


def retention_priority_list(labelled: DataFrame, end: Column, instalments: int = 12) -> DataFrame:
    """Running plans by the amount that a lapse is expected to cost over the coming instalments.

    Plans are those with a row in the month ``end`` and no lapse.  The chance of a
    miss after 0, 1 or 2 misses in a row is that of the plan's category; a third
    miss ends the plan, and each instalment after it is lost.  Equal losses share a
    rank.  Ranks come from the table of different losses, which has at most one
    row per category, run of misses and amount, not from a sort of all plans.
    """
    rows = with_miss_runs(labelled).withColumn("before", F.coalesce(F.lag("miss_run").over(investor_window()), F.lit(0)))
    known, missed = F.col("payment_status").isin(PAID, MISSED), F.col("payment_status") == MISSED
    chance = [F.coalesce(F.try_divide(F.count_if(missed & (F.col("before") == s)), F.count_if(known & (F.col("before") == s))), F.lit(0.0)) for s in range(3)]
    categories = rows.groupBy("sebi_category").agg(F.array(*chance).alias("p"))

    def next_instalment(s: Column, _: Column) -> Column:
        p, v = F.col("p"), s["lapsed"]
        lapsed = F.array(*[p[i] * (v[i + 1] if i < 2 else F.lit(1.0)) + (1 - p[i]) * v[0] for i in range(3)])
        return F.struct(lapsed.alias("lapsed"), F.zip_with(s["lost"], v, lambda a, b: a + b).alias("lost"))

    none = F.array(*[F.lit(0.0)] * 3)
    lost = F.aggregate(F.sequence(F.lit(1), F.lit(instalments)), F.struct(none.alias("lapsed"), none.alias("lost")), next_instalment, lambda s: s["lost"])
    plans = (
        rows.filter((F.col(MONTH) == end) & (F.col("discontinued") == 0))
        .select(INVESTOR, "sebi_category", "sip_amount", F.col("miss_run").cast("int").alias("current_miss_run"))
        .join(categories.select("sebi_category", lost.alias("lost")), "sebi_category")
        .withColumn("expected_loss", F.greatest(F.coalesce("sip_amount", F.lit(0)), F.lit(0)) * F.get("lost", F.col("current_miss_run")))
    )
    down = Window.orderBy(F.desc("expected_loss")).rowsBetween(Window.unboundedPreceding, 0)
    ranks = (
        plans.groupBy("expected_loss")
        .agg(F.count("*").alias("n"))
        .withColumn("priority_rank", F.sum("n").over(down) - F.col("n") + 1)
        .withColumn("covered", F.sum(F.col("n") * F.col("expected_loss")).over(down))
        .withColumn("covered_loss_pct", F.try_divide(F.lit(100.0) * F.col("covered"), F.max("covered").over(Window.partitionBy())))
    )
    return plans.join(ranks, "expected_loss").select(
        INVESTOR, "sebi_category", "sip_amount", "current_miss_run", "expected_loss", "priority_rank", "covered_loss_pct"
    )


def technical_lapse_report(panel: DataFrame, events: DataFrame, k: int = 3) -> DataFrame:
    """Lapses that would not have happened, or only later, without debits that failed for technical reasons.

    Of several debits for an instalment the latest counts; resent events change
    nothing.  Lapses are labelled twice, as delivered and with technical misses taken as
    paid, over the same partitioning by investor.
    """
    latest = F.max_by(F.struct("payment_status", "failure_reason"), F.struct("event_time", "event_id"))
    technical = (
        events.groupBy(INVESTOR, F.col("due_month").alias(MONTH))
        .agg(latest.alias("debit"))
        .filter((F.col("debit.payment_status") == MISSED) & (F.col("debit.failure_reason") == TECHNICAL))
        .select(INVESTOR, MONTH, F.lit(1).alias("technical"))
    )
    flagged = panel.join(technical, [INVESTOR, MONTH], "left").withColumn(
        "technical", F.when(F.col("payment_status") == MISSED, F.coalesce("technical", F.lit(0))).otherwise(F.lit(0))
    )
    first = (
        label_lapses(flagged, k, truncate=False, keep=("technical",))
        .withColumn("lapse_month", F.col("discontinuation_date"))
        .withColumn("technical_misses", F.sum("technical").over(investor_window().rowsBetween(1 - k, 0)).cast("int"))
        .withColumn("payment_status", F.when(F.col("technical") == 1, F.lit(PAID)).otherwise(F.col("payment_status")))
    )
    second = label_lapses(first, k, truncate=False, keep=("lapse_month", "technical_misses"))
    later = F.col("discontinuation_date")
    return second.filter((F.col(MONTH) == F.col("lapse_month")) & (later.isNull() | (later > F.col("lapse_month")))).select(
        INVESTOR, "scheme_code", "sip_amount", "lapse_month", later.alias("later_lapse_month"), "technical_misses"
    )


def step_up_effect(labelled: DataFrame, end: Column, months: int = 12) -> DataFrame:
    """Whether investors who raise their amount lapse less in the following ``months`` than their peers.

    An investor steps up once, at the first row above the amount before it.  Peers have
    a row in the same month with the same category and tenure, an amount in the band that the
    investor came from, and have not stepped up yet.  Peers are counted by these
    four values first, so that step-ups are joined with counts, not with people.
    """
    so_far = investor_window().rowsBetween(Window.unboundedPreceding, 0)
    earlier = investor_window().rowsBetween(Window.unboundedPreceding, -1)
    lapse = F.col("discontinuation_date")
    rows = (
        labelled.withColumn("amount", F.last("sip_amount", ignorenulls=True).over(so_far))
        .withColumn("old", F.last("sip_amount", ignorenulls=True).over(earlier))
        .withColumn("stepped", F.min(F.when(F.col("sip_amount") > F.col("old"), F.col(MONTH))).over(Window.partitionBy(INVESTOR)))
        .withColumn("lapses_soon", F.coalesce(lapse <= F.add_months(MONTH, months), F.lit(False)))
        .filter((lapse.isNull() | (lapse > F.col(MONTH))) & (F.add_months(MONTH, months) <= end))
    )
    cell = [MONTH, "sebi_category", "tenure_months", "sip_band"]
    peers = (
        rows.filter(F.col("stepped").isNull() | (F.col("stepped") > F.col(MONTH)))
        .withColumn("sip_band", ticket_band("amount"))
        .groupBy(*cell)
        .agg((F.lit(100.0) * F.count_if("lapses_soon") / F.count("*")).alias("peer_pct"))
    )
    own_pct = F.when(F.col("peer_pct").isNotNull(), F.when(F.col("lapses_soon"), F.lit(100.0)).otherwise(F.lit(0.0)))
    return (
        rows.filter(F.col("stepped") == F.col(MONTH))
        .withColumn("sip_band", ticket_band("old"))
        .join(peers, cell, "left")
        .groupBy("sip_band")
        .agg(F.count("*").alias("step_ups"), F.count("peer_pct").alias("matched"), F.avg(own_pct).alias("lapse_pct"), F.avg("peer_pct").alias("peer_lapse_pct"))
        .orderBy("sip_band")
    )
