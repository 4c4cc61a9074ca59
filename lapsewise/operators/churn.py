"""Churn rates by segment, at investor and row level, and the dashboard aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewise.functions.exprs import BAND_LABELS, PAID, pct, round_ratio, ticket_band
from lapsewise.operators import lapses
from lapsewise.operators.common import INVESTOR, MONTH, investor_flag


def with_ticket_band(panel: DataFrame, amount: str = "sip_amount") -> DataFrame:
    """Adds ``sip_band`` to every row."""
    return panel.withColumn("sip_band", ticket_band(amount))


def churn_rate(panel: DataFrame, by: str) -> DataFrame:
    """Investor-level churn rate per value of ``by``.

    Each investor counts once per value (the largest flag among those rows), so
    an investor seen under two values counts in both.  The first aggregation is
    keyed by investor and reuses the panel's partitioning; the second combines
    map-side before its small shuffle, so a hot segment never lands whole in
    one task.
    """
    flags = investor_flag(panel, (by,))
    return (
        flags.groupBy(by)
        .agg(F.count("flag").alias("total_investors"), F.coalesce(F.sum("flag"), F.lit(0)).cast("bigint").alias("discontinued_investors"))
        .withColumn("churn_rate_pct", pct(F.col("discontinued_investors"), F.col("total_investors")))
    )


def churn_by_category(panel: DataFrame) -> DataFrame:
    """Investor-level churn per fund category, highest rate first."""
    return churn_rate(panel, "sebi_category").orderBy(F.desc_nulls_last("churn_rate_pct"), "sebi_category")


def churn_by_city_tier(panel: DataFrame) -> DataFrame:
    """Investor-level churn per city tier, counting an investor once per tier."""
    return churn_rate(panel, "city_tier")


def churn_by_occupation(panel: DataFrame) -> DataFrame:
    """Investor-level churn per occupation type, counting an investor once per occupation."""
    return churn_rate(panel, "occupation_type").orderBy(F.desc_nulls_last("churn_rate_pct"), F.asc_nulls_last("occupation_type"))


def band_labels(spark: SparkSession) -> DataFrame:
    """The three ticket-band labels with their display order, built on the JVM side."""
    labels = F.array(*[F.lit(label) for label in BAND_LABELS])
    return spark.range(len(BAND_LABELS)).select(
        F.element_at(labels, (F.col("id") + 1).cast("int")).alias("sip_band"), F.col("id").cast("int").alias("band_order")
    )


def churn_by_ticket_band(panel: DataFrame) -> DataFrame:
    """Investor-level churn for the low, mid and high bands: always three rows in that order.

    The rates are left-joined onto the fixed label list, so an empty band is a
    row with NULL measures; the NULL band is not reported.
    """
    rates = churn_rate(with_ticket_band(panel), "sip_band").filter(F.col("sip_band").isNotNull())
    labels = band_labels(panel.sparkSession)
    return (
        F.broadcast(labels)
        .join(rates, "sip_band", "left")
        .orderBy("band_order")
        .select("sip_band", "total_investors", "discontinued_investors", "churn_rate_pct")
    )


def row_churn(panel: DataFrame, by: str) -> DataFrame:
    """Row-level share of churn-flagged rows per value of ``by``; long histories weigh more."""
    return (
        panel.groupBy(by)
        .agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(F.col("discontinued") == 1).alias("discontinued_rows"))
        .withColumn("row_churn_pct", pct(F.col("discontinued_rows"), F.col("total_rows")))
    )


def row_churn_by_category(panel: DataFrame) -> DataFrame:
    return row_churn(panel, "sebi_category")


def row_churn_by_city_tier(panel: DataFrame) -> DataFrame:
    return row_churn(panel, "city_tier")


def row_churn_by_ticket_band(panel: DataFrame) -> DataFrame:
    return row_churn(with_ticket_band(panel), "sip_band")


def avg_tenure_by_category(panel: DataFrame) -> DataFrame:
    """Mean tenure per category over rows, rounded exactly."""
    from lapsewise.functions.exprs import round_ratio

    return panel.groupBy("sebi_category").agg(
        round_ratio(F.sum("tenure_months"), F.count("tenure_months"), 2).alias("avg_tenure_months")
    )


def churn_rate_bias(panel: DataFrame, by: str = "sebi_category") -> DataFrame:
    """Row-level and investor-level churn rates side by side, with the gap in points.

    Both rates come from one pass: per investor and segment the row count, the
    flagged-row count and the flag, then per segment their sums.
    """
    per_investor = panel.groupBy(INVESTOR, by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("discontinued") == 1).alias("flagged_rows"),
        F.max("discontinued").alias("flag"),
    )
    seg = per_investor.groupBy(by).agg(
        F.sum("rows").alias("total_rows"),
        F.sum("flagged_rows").alias("discontinued_rows"),
        F.count("flag").alias("total_investors"),
        F.coalesce(F.sum("flag"), F.lit(0)).alias("discontinued_investors"),
    )
    row_pct = pct(F.col("discontinued_rows"), F.col("total_rows"))
    inv_pct = pct(F.col("discontinued_investors"), F.col("total_investors"))
    gap = (F.round(inv_pct * 100) - F.round(row_pct * 100)) / F.lit(100.0)
    return seg.select(by, row_pct.alias("row_churn_pct"), inv_pct.alias("churn_rate_pct"), gap.alias("gap_points"))


def churn_kpis(panel: DataFrame) -> DataFrame:
    """Total, churned and active investors and the churn rate, as one row."""
    flags = investor_flag(panel)
    return (
        flags.agg(F.count(F.lit(1)).alias("total_investors"), F.count_if(F.col("flag") == 1).alias("churned_investors"))
        .withColumn("active_investors", F.col("total_investors") - F.col("churned_investors"))
        .withColumn("churn_rate_pct", pct(F.col("churned_investors"), F.col("total_investors")))
    )


def churned_share_by_category(category_rates: DataFrame) -> DataFrame:
    """Each category's churned investors and share of all churned investors.

    The total is a window over the category rows of an aggregate, a table whose
    size is the number of categories.
    """
    total = F.sum("discontinued_investors").over(Window.partitionBy())
    return category_rates.select(
        "sebi_category",
        F.col("discontinued_investors").alias("churned_investors"),
        pct(F.col("discontinued_investors"), total).alias("pct_of_churned"),
    )


def churned_by_scheme(panel: DataFrame) -> DataFrame:
    """Distinct churned investors per (scheme code, scheme name); name variants are separate rows.

    The distinct count is two aggregation levels (scheme and investor, then
    scheme), so no Expand is planned and the hot scheme combines map-side.
    """
    per = panel.groupBy("scheme_code", "scheme_name", INVESTOR).agg(F.max(F.col("discontinued") == 1).alias("churned"))
    return (
        per.groupBy("scheme_code", "scheme_name")
        .agg(F.count_if(F.col("churned")).alias("churned_investors"))
        .orderBy(F.desc("churned_investors"), "scheme_code", "scheme_name")
    )


def scheme_churn_rank(panel: DataFrame) -> DataFrame:
    """Investor churn per (category, scheme, name), dense-ranked within the category on the rounded rate."""
    per = panel.groupBy("sebi_category", "scheme_code", "scheme_name", INVESTOR).agg(
        F.max(F.col("discontinued") == 1).alias("churned")
    )
    rates = (
        per.groupBy("sebi_category", "scheme_code", "scheme_name")
        .agg(F.count(F.lit(1)).alias("total_investors"), F.count_if(F.col("churned")).alias("discontinued_investors"))
        .withColumn("churn_rate_pct", pct(F.col("discontinued_investors"), F.col("total_investors")))
    )
    # The ranked table has one row per scheme and name, a product dimension.
    rank_w = Window.partitionBy("sebi_category").orderBy(F.desc("churn_rate_pct"))
    return rates.withColumn("churn_rank_in_category", F.dense_rank().over(rank_w).cast("int"))


def monthly_volume_trend(panel: DataFrame) -> DataFrame:
    """Monthly instalments, scheduled and paid amounts, split by the investor's eventual churn flag."""
    flag = F.max("discontinued").over(Window.partitionBy(INVESTOR))
    return (
        panel.withColumn("_flag", flag)
        .groupBy(MONTH, F.col("_flag").alias("discontinued"))
        .agg(
            F.count(F.lit(1)).alias("instalments"),
            F.sum("sip_amount").cast("bigint").alias("scheduled_amount"),
            F.coalesce(F.sum(F.when(F.col("payment_status") == PAID, F.col("sip_amount"))), F.lit(0))
            .cast("bigint")
            .alias("paid_amount"),
        )
    )


def investor_summary(panel: DataFrame) -> DataFrame:
    """One row per investor: latest attributes, cohort, final tenure, totals and lapse.

    The cohort is the earliest month, unless the panel is a slice that names it.
    """
    cohort = "cohort_month" if "cohort_month" in panel.columns else MONTH
    latest = F.max_by(F.struct("scheme_name", "sebi_category", "city_tier", "sip_amount"), MONTH)
    return panel.groupBy(INVESTOR).agg(
        latest.alias("_last"),
        F.min(cohort).alias("cohort_month"),
        F.max("tenure_months").alias("final_tenure"),
        F.count_if(F.col("payment_status") == PAID).alias("total_paid"),
        F.count_if(F.col("payment_status") == "Missed").alias("total_missed"),
        F.max("discontinued").alias("discontinued"),
        F.max("discontinuation_date").alias("discontinuation_date"),
    )


def investor_detail(panel: DataFrame) -> DataFrame:
    """The dashboard's investor detail table."""
    return investor_summary(panel).select(
        INVESTOR,
        F.col("_last.scheme_name").alias("scheme_name"),
        F.col("_last.sebi_category").alias("sebi_category"),
        F.col("_last.city_tier").alias("city_tier"),
        F.col("_last.sip_amount").alias("sip_amount"),
        "cohort_month",
        "final_tenure",
        "total_paid",
        "total_missed",
        "discontinued",
        "discontinuation_date",
    )


def tenure_vs_ticket(panel: DataFrame) -> DataFrame:
    """Investors per (final tenure, latest amount, churn flag), behind the scatter chart."""
    per = panel.groupBy(INVESTOR).agg(
        F.max("tenure_months").alias("final_tenure"),
        F.max_by(F.struct("sip_amount"), MONTH).alias("_last"),
        F.max("discontinued").alias("discontinued"),
    )
    return per.groupBy("final_tenure", F.col("_last.sip_amount").alias("sip_amount"), "discontinued").agg(
        F.count(F.lit(1)).alias("investor_count")
    )


def churn_by_segment_rollup(panel: DataFrame) -> DataFrame:
    """Investor churn by category, tier and band with every leading subtotal and a grand total.

    Investors are first counted per full (category, tier, band) cell; the
    rollup then runs on that small cell table, so the Expand it plans
    multiplies cells, not investors.
    """
    per = panel.groupBy(INVESTOR).agg(
        F.max_by(F.struct("sebi_category", "city_tier", "sip_amount"), MONTH).alias("_last"),
        F.max(F.col("discontinued") == 1).alias("churned"),
    )
    cells = per.groupBy(
        F.col("_last.sebi_category").alias("sebi_category"),
        F.col("_last.city_tier").alias("city_tier"),
        ticket_band(F.col("_last.sip_amount")).alias("sip_band"),
    ).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.coalesce(F.col("churned"), F.lit(False))).alias("c"))
    level = F.grouping("sebi_category") + F.grouping("city_tier") + F.grouping("sip_band")
    return (
        cells.rollup("sebi_category", "city_tier", "sip_band")
        .agg(level.cast("int").alias("grouping_level"), F.sum("n").alias("investors"), F.sum("c").alias("churned_investors"))
        .withColumn("churn_rate_pct", pct(F.col("churned_investors"), F.col("investors")))
    )


def monthly_collection_efficiency(panel: DataFrame) -> DataFrame:
    """Per month, the instalment amount collected against the amount due.

    Only 'Paid' and 'Missed' rows with an amount count as due.  The aggregate
    combines map-side, so the shuffle carries one partial row per month and task.
    """
    due = panel.filter(F.col("payment_status").isin(PAID, "Missed") & F.col("sip_amount").isNotNull())
    return (
        due.groupBy(MONTH)
        .agg(
            F.sum("sip_amount").cast("bigint").alias("due_amount"),
            F.coalesce(F.sum(F.when(F.col("payment_status") == PAID, F.col("sip_amount"))), F.lit(0))
            .cast("bigint")
            .alias("collected_amount"),
        )
        .withColumn("efficiency_pct", pct(F.col("collected_amount"), F.col("due_amount"), wide=True))
    )


def scheme_scorecard(panel: DataFrame, schemes: DataFrame) -> DataFrame:
    """One line per scheme: investors, rule lapses, miss rate, tenure at lapse and collections.

    The lapse rule runs once over the whole history (``truncate=False``); a row
    belongs to the truncated history when it is not after the investor's lapse
    month, which is exact because the panel holds one row per investor-month.
    The first aggregation is keyed by (scheme, investor) and reuses the panel's
    investor partitioning; the second is keyed by scheme and combines map-side,
    so a scheme holding most investors never lands whole in one task.  The
    master is a dimension joined to the per-scheme table; adaptive execution
    broadcasts it when its measured size allows.
    """
    labelled = lapses.label_lapses(panel, truncate=False)
    lapse_month = F.col("discontinuation_date")
    kept = lapse_month.isNull() | (F.col(MONTH) <= lapse_month)
    is_lapse_row = F.col(MONTH) == lapse_month
    per = labelled.groupBy("scheme_code", INVESTOR).agg(
        F.max(kept & (F.col("discontinued") == 1)).alias("_lapsed"),
        F.count_if(F.col("payment_status") == PAID).alias("_paid"),
        F.count_if(F.col("payment_status") == "Missed").alias("_missed"),
        F.sum(F.when(F.col("payment_status") == PAID, F.col("sip_amount"))).alias("_collected"),
        F.sum(F.when(is_lapse_row, F.col("tenure_months"))).alias("_lapse_tenure"),
        F.count_if(is_lapse_row).alias("_lapse_rows"),
    )
    cards = per.groupBy("scheme_code").agg(
        F.count(F.lit(1)).alias("investors"),
        F.count_if(F.col("_lapsed")).alias("rule_lapsed"),
        F.sum("_paid").alias("_paid"),
        F.sum("_missed").alias("_missed"),
        F.coalesce(F.sum("_collected"), F.lit(0)).cast("bigint").alias("collected_amount"),
        F.sum("_lapse_tenure").alias("_lapse_tenure"),
        F.sum("_lapse_rows").alias("_lapse_rows"),
    )
    master = schemes.select("scheme_code", F.col("scheme_name").alias("master_name"), "fund_house")
    return cards.join(master, "scheme_code", "left").select(
        "scheme_code",
        "master_name",
        "fund_house",
        "investors",
        "rule_lapsed",
        pct(F.col("rule_lapsed"), F.col("investors")).alias("lapse_rate_pct"),
        pct(F.col("_missed"), F.col("_paid") + F.col("_missed")).alias("miss_rate_pct"),
        round_ratio(F.col("_lapse_tenure"), F.col("_lapse_rows")).alias("avg_lapse_tenure"),
        "collected_amount",
    )
