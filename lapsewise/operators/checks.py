"""Data-quality checks of the raw feed and reconciliations between methods and sources."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.exprs import MISSED, PAID, normalize_status, pct, ticket_band
from lapsewise.operators.common import INVESTOR, MONTH, investor_window, with_miss_runs
from lapsewise.operators.streaks import CONFIRMED_START, label_misses
from lapsewise.schema import FEED_COLUMNS


def _month_index(c: str):
    return F.year(c) * 12 + F.month(c)


def panel_profile(feed: DataFrame) -> DataFrame:
    """Sizes, date range, unknown statuses and investors breaking each panel invariant.

    i1: two or more rows for one month; i2: months with gaps; i3: more than one
    scheme, category or amount; i4: more than one lapse flag value (NULL is a
    value); i5: a lapse flag whose date is NULL, has no row, or is followed by
    rows.  The (investor, month) and investor aggregates both combine map-side
    before their shuffles, so copies of a hot key collapse first; the sets they
    collect are bounded by months and lapse dates, and a one-row aggregate
    ends it.  Scheme and category counts come from the distinct (scheme,
    category) pairs.
    """
    per_month = feed.groupBy(INVESTOR, MONTH).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~F.coalesce(F.col("payment_status").isin(PAID, MISSED), F.lit(False))).alias("unknown"),
        F.min("scheme_code").alias("min_code"),
        F.max("scheme_code").alias("max_code"),
        F.min("sebi_category").alias("min_cat"),
        F.max("sebi_category").alias("max_cat"),
        F.min("sip_amount").alias("min_amt"),
        F.max("sip_amount").alias("max_amt"),
        F.min("discontinued").alias("min_flag"),
        F.max("discontinued").alias("max_flag"),
        F.count("discontinued").alias("flags"),
        F.collect_set(F.when(F.col("discontinued") == 1, F.col("discontinuation_date"))).alias("lapse_dates"),
        F.count_if((F.col("discontinued") == 1) & F.col("discontinuation_date").isNull()).alias("undated"),
    )
    per_investor = per_month.groupBy(INVESTOR).agg(
        F.sum("n").alias("rows"),
        F.sum("unknown").alias("unknown"),
        F.max("n").alias("max_n"),
        F.count(F.lit(1)).alias("months"),
        F.min(MONTH).alias("first"),
        F.max(MONTH).alias("last"),
        F.collect_set(MONTH).alias("month_set"),
        ((F.min("min_code") != F.max("max_code")) | (F.min("min_cat") != F.max("max_cat")) | (F.min("min_amt") != F.max("max_amt"))).alias(
            "multi"
        ),
        F.min("min_flag").alias("min_flag"),
        F.max("max_flag").alias("max_flag"),
        (F.sum("flags") < F.sum("n")).alias("has_null_flag"),
        F.array_distinct(F.flatten(F.collect_list("lapse_dates"))).alias("lapse_dates"),
        F.sum("undated").alias("undated"),
    )
    i4 = (F.col("min_flag") != F.col("max_flag")) | (F.col("has_null_flag") & F.col("max_flag").isNotNull())
    bad_date = F.exists(
        "lapse_dates", lambda d: ~F.array_contains(F.col("month_set"), d) | (F.col("last") > d)
    )
    i5 = (F.col("max_flag") == 1) & ((F.col("undated") > 0) | bad_date)
    gap = F.col("months") < (_month_index("last") - _month_index("first") + F.lit(1))
    counts = per_investor.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("investors"),
        F.min("first").alias("first_month"),
        F.max("last").alias("last_month"),
        F.coalesce(F.sum("unknown"), F.lit(0)).cast("bigint").alias("unknown_statuses"),
        F.count_if(F.col("max_n") >= 2).alias("i1_violations"),
        F.count_if(gap).alias("i2_violations"),
        F.count_if(F.coalesce(F.col("multi"), F.lit(False))).alias("i3_violations"),
        F.count_if(F.coalesce(i4, F.lit(False))).alias("i4_violations"),
        F.count_if(F.coalesce(i5, F.lit(False))).alias("i5_violations"),
    )
    # Distinct (scheme, category) pairs first: a table the size of the product
    # dimension, on which the two distinct counts are cheap.  The two one-row
    # results are stacked and collapsed by one more aggregate, so neither a
    # join nor a subquery is needed.
    pairs = feed.select("scheme_code", "sebi_category").distinct()
    dims = pairs.agg(F.count_distinct("scheme_code").alias("schemes"), F.count_distinct("sebi_category").alias("categories"))
    order = [
        "total_rows",
        "investors",
        "schemes",
        "categories",
        "first_month",
        "last_month",
        "unknown_statuses",
        "i1_violations",
        "i2_violations",
        "i3_violations",
        "i4_violations",
        "i5_violations",
    ]
    stacked = counts.unionByName(dims, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in order])


def churn_reconciliation(panel: DataFrame, window_end: dt.date | None = None, k: int = 3) -> DataFrame:
    """Churned investors counted four ways, and whether they agree.

    by_flag: any row flagged; by_streak: a run of k or more misses; by_lookahead:
    a miss followed by k - 1 more; by_cohort: investors whose rows stop before
    the window end E, plus flagged investors whose last month is E, minus early
    stops without a flag.  E defaults to the panel's latest month.
    """
    end = F.lit(window_end) if window_end is not None else panel.agg(F.max(MONTH)).scalar()
    runs = with_miss_runs(panel)
    w = investor_window()
    ahead = F.lead("payment_status", 1).over(w) == MISSED
    for i in range(2, k):
        ahead = ahead & (F.lead("payment_status", i).over(w) == MISSED)
    staged = runs.withColumn("_start", (F.col("payment_status") == MISSED) & F.coalesce(ahead, F.lit(False)))
    per = staged.groupBy(INVESTOR).agg(
        F.max(F.col("discontinued") == 1).alias("flag"),
        F.max(F.col("miss_run") >= k).alias("streak"),
        F.max("_start").alias("lookahead"),
        F.max(MONTH).alias("last"),
    )
    flag = F.coalesce(F.col("flag"), F.lit(False))
    counts = per.agg(
        F.count_if(flag).alias("by_flag"),
        F.count_if(F.col("streak")).alias("by_streak"),
        F.count_if(F.col("lookahead")).alias("by_lookahead"),
        (
            F.count_if(F.col("last") < end)
            + F.count_if(flag & (F.col("last") == end))
            - F.count_if((F.col("last") < end) & ~flag)
        ).alias("by_cohort"),
    )
    agree = (F.col("by_flag") == F.col("by_streak")) & (F.col("by_streak") == F.col("by_lookahead")) & (
        F.col("by_lookahead") == F.col("by_cohort")
    )
    return counts.withColumn("consistent", agree)


def churn_lookahead_investors(panel: DataFrame) -> DataFrame:
    """Investors with at least one confirmed streak start."""
    return label_misses(panel).filter(F.col("miss_outcome") == CONFIRMED_START).select(INVESTOR).distinct()


def segment_totals_check(panel: DataFrame) -> DataFrame:
    """Whether ticket-band segment sizes add up to the investor count (the NULL band is a value)."""
    pairs = panel.select(INVESTOR, ticket_band("sip_amount").alias("sip_band")).distinct()
    per = pairs.groupBy(INVESTOR).agg(F.count(F.lit(1)).alias("bands"))
    return per.agg(F.coalesce(F.sum("bands"), F.lit(0)).cast("bigint").alias("segment_total"), F.count(F.lit(1)).alias("total_investors")).withColumn(
        "consistent", F.col("segment_total") == F.col("total_investors")
    )


def duplicate_month_report(feed: DataFrame) -> DataFrame:
    """Investor-months delivered more than once: copies told apart from conflicting corrections.

    Identical rows are counted first, an aggregate that combines map-side, so
    a hot group of copies collapses before any shuffle; the distinct rows are
    then combined per (investor, month), again map-side before their shuffle.
    Rows of one investor, month and arrival are told apart by a 64-bit hash of their
    other columns, which keeps the groups that a task holds small.
    """
    keys = (INVESTOR, MONTH, "received_at")
    rest = [c for c in FEED_COLUMNS if c not in keys]
    # The hash passes over NULLs, so it also takes where they are.
    content = F.xxhash64(*rest, *[F.isnull(c) for c in rest]).alias("_content")
    status = normalize_status("payment_status")
    status_key = F.when(status == PAID, 1).when(status == MISSED, 2).otherwise(0).alias("_status")
    copies = feed.select(*keys, content, status_key).groupBy(*keys, "_content", "_status").agg(F.count(F.lit(1)).alias("_copies"))
    return (
        copies.groupBy(INVESTOR, MONTH)
        .agg(
            F.sum("_copies").cast("bigint").alias("delivered_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            sum(F.max((F.col("_status") == s).cast("bigint")) for s in range(3)).alias("distinct_statuses"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .filter(F.col("delivered_rows") >= 2)
    )


def month_gap_report(panel: DataFrame) -> DataFrame:
    """Calendar months missing inside each investor's history, with the tenure just before the gap."""
    w = investor_window()
    nxt = F.lead(MONTH).over(w)
    staged = panel.select(INVESTOR, MONTH, "tenure_months", nxt.alias("_next")).filter(
        F.col("_next").isNotNull() & (F.add_months(F.col(MONTH), 1) < F.col("_next"))
    )
    missing = F.sequence(F.add_months(F.col(MONTH), 1), F.add_months(F.col("_next"), -1), F.expr("INTERVAL 1 MONTH"))
    return staged.select(INVESTOR, F.explode(missing).alias("missing_month"), F.col("tenure_months").alias("tenure_before"))


def status_value_audit(feed: DataFrame) -> DataFrame:
    """Every raw status spelling, byte for byte, its row count and its clean value."""
    return feed.groupBy(F.col("payment_status").alias("raw_status")).agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "normalized_status", normalize_status("raw_status")
    )


def feed_latency_report(feed: DataFrame, on_time_days: int = 15) -> DataFrame:
    """Per instalment month: rows, rows on time, late rows and the longest delay in whole days."""
    day_us = 86_400_000_000
    diff = F.unix_micros("received_at") - F.unix_micros(F.col(MONTH).cast("timestamp"))
    delay = F.call_function("div", diff - F.pmod(diff, F.lit(day_us)), F.lit(day_us))
    return (
        feed.withColumn("_delay", delay)
        .groupBy(MONTH)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_delay") < on_time_days).alias("on_time_rows"),
            F.count_if(~(F.col("_delay") < on_time_days)).alias("late_rows"),
            F.max("_delay").cast("int").alias("max_delay_days"),
        )
    )


def flag_vs_rule_mismatch(panel: DataFrame, k: int = 3) -> DataFrame:
    """Investors whose registrar flag or date disagrees with the k-miss rule on their payments.

    The rule's lapse month is found in the same window pass that reads the
    source flags, so both sides come from one per-investor aggregate.
    """
    runs = with_miss_runs(panel)
    per = runs.groupBy(INVESTOR).agg(
        F.max("discontinued").alias("source_discontinued"),
        F.max("discontinuation_date").alias("source_date"),
        F.min(F.when(F.col("miss_run") == k, F.col(MONTH))).alias("rule_date"),
    )
    rule_flag = F.when(F.col("rule_date").isNotNull(), F.lit(1)).otherwise(F.lit(0))
    return (
        per.withColumn("rule_discontinued", rule_flag)
        .filter(
            ~F.col("source_discontinued").eqNullSafe(F.col("rule_discontinued")) | ~F.col("source_date").eqNullSafe(F.col("rule_date"))
        )
        .select(INVESTOR, "source_discontinued", "source_date", "rule_discontinued", "rule_date")
    )


def scheme_master_mismatch(panel: DataFrame, schemes: DataFrame) -> DataFrame:
    """Scheme names or categories in the feed that disagree with the master, and unknown codes.

    The master is a dimension; adaptive execution broadcasts it when its
    measured size allows and falls back to a shuffle join otherwise.
    """
    combos = panel.groupBy("scheme_code", "scheme_name", "sebi_category").agg(F.count(F.lit(1)).alias("rows"))
    master = schemes.select(
        "scheme_code", F.col("scheme_name").alias("master_scheme_name"), F.col("sebi_category").alias("master_category"), F.lit(True).alias("_known")
    )
    joined = combos.join(master, "scheme_code", "left")
    name_ok = F.col("scheme_name").eqNullSafe(F.col("master_scheme_name"))
    cat_ok = F.col("sebi_category").eqNullSafe(F.col("master_category"))
    issue = (
        F.when(F.col("_known").isNull(), F.lit("unknown_code"))
        .when(~name_ok & ~cat_ok, F.lit("name_and_category_differ"))
        .when(~name_ok, F.lit("name_differs"))
        .when(~cat_ok, F.lit("category_differs"))
    )
    return joined.withColumn("issue", issue).filter(F.col("issue").isNotNull()).select(
        "scheme_code", "scheme_name", "sebi_category", "rows", "master_scheme_name", "master_category", "issue"
    )


def amount_change_investors(panel: DataFrame) -> DataFrame:
    """Investors whose monthly amount changes, with first and last amounts and the first change month."""
    amounts = panel.filter(F.col("sip_amount").isNotNull())
    w = investor_window()
    staged = amounts.withColumn("_prev", F.lag("sip_amount").over(w))
    per = staged.groupBy(INVESTOR).agg(
        F.min_by("sip_amount", MONTH).alias("first_amount"),
        F.max_by("sip_amount", MONTH).alias("last_amount"),
        F.min(F.when(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("sip_amount")), F.col(MONTH))).alias("change_month"),
        F.size(F.collect_set("sip_amount")).cast("bigint").alias("distinct_amounts"),
    )
    return per.filter(F.col("distinct_amounts") >= 2)


def correction_impact(feed: DataFrame) -> DataFrame:
    """Investor-months whose normalized status was changed by a later delivery."""
    status = normalize_status("payment_status")
    per = feed.groupBy(INVESTOR, MONTH).agg(
        F.min_by(F.struct(status.alias("s")), "received_at").alias("_first"),
        F.max_by(F.struct(status.alias("s")), "received_at").alias("_final"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("final_received"),
    )
    return per.filter(~F.col("_first.s").eqNullSafe(F.col("_final.s"))).select(
        INVESTOR,
        MONTH,
        F.col("_first.s").alias("first_status"),
        F.col("_final.s").alias("final_status"),
        "first_received",
        "final_received",
    )


def event_statuses(events: DataFrame) -> DataFrame:
    """One debit status per (investor, due month): resent ids once, the latest attempt winning."""
    unique = events.groupBy("event_id").agg(
        F.min_by(F.struct("investor_id", "due_month", "payment_status", "event_time"), "ingest_time").alias("e")
    )
    return unique.groupBy(F.col("e.investor_id").alias(INVESTOR), F.col("e.due_month").alias(MONTH)).agg(
        F.max_by(F.col("e.payment_status"), F.struct(F.col("e.event_time"), F.col("event_id"))).alias("event_status")
    )


def event_failure_reasons(events: DataFrame) -> DataFrame:
    """Missed debits per due month and failure reason, with their share of the month's missed debits.

    A resent event id counts once, as first received.  The debits are summed
    per (month, reason, investor) and then per (month, reason); both levels
    combine map-side, so a reason or investor holding most events never lands
    whole in one task.  The share is a window over the (month, reason) table,
    whose size is months times reasons.  A NULL reason is its own row.
    """
    unique = events.groupBy("event_id").agg(
        F.min_by(F.struct("investor_id", "due_month", "payment_status", "failure_reason", "amount"), "ingest_time").alias("e")
    )
    missed = unique.filter(F.col("e.payment_status") == MISSED).select("e.*")
    per = missed.groupBy("due_month", "failure_reason", INVESTOR).agg(
        F.count(F.lit(1)).alias("_debits"), F.sum("amount").alias("_amount")
    )
    reasons = per.groupBy("due_month", "failure_reason").agg(
        F.sum("_debits").alias("missed_debits"),
        F.count(F.lit(1)).alias("investors"),
        F.coalesce(F.sum("_amount"), F.lit(0)).cast("bigint").alias("missed_amount"),
    )
    month_total = F.sum("missed_debits").over(Window.partitionBy("due_month"))
    return reasons.withColumn("pct_of_month_misses", pct(F.col("missed_debits"), month_total))


def event_panel_reconciliation(events: DataFrame, panel: DataFrame) -> DataFrame:
    """Instalments where the debit stream and the panel disagree, or one lacks the other.

    The events' due-month range is one aggregate whose two values come back to
    the driver, so the panel filter is a literal range that reaches the scan;
    both sides are then full-outer joined on (investor, month).
    """
    lo, hi = events.agg(F.min("due_month"), F.max("due_month")).first()
    side = panel.filter((F.col(MONTH) >= lo) & (F.col(MONTH) <= hi)).select(
        INVESTOR, MONTH, F.col("payment_status").alias("panel_status"), F.lit(True).alias("_in_panel")
    )
    ev = event_statuses(events).withColumn("_in_events", F.lit(True))
    joined = ev.join(side, [INVESTOR, MONTH], "full_outer")
    differs = F.col("_in_panel").isNull() | F.col("_in_events").isNull() | ~F.col("event_status").eqNullSafe(F.col("panel_status"))
    return joined.filter(differs).select(INVESTOR, MONTH, "event_status", "panel_status")


def profile_vs_panel_mismatch(panel: DataFrame, history: DataFrame) -> DataFrame:
    """Panel rows whose tier or occupation differs from the profile version valid in that month.

    An as-of join without pairs: panel rows and profile versions are unioned,
    ordered per investor by time (a row at the start of its following month,
    after versions of that instant are excluded), and each row carries forward
    the last version seen; rows before any version take the earliest one.
    """
    rows = panel.select(
        INVESTOR,
        F.add_months(F.col(MONTH), 1).cast("timestamp").alias("_t"),
        F.lit(0).alias("_kind"),
        MONTH,
        F.col("city_tier").alias("panel_city_tier"),
        F.col("occupation_type").alias("panel_occupation"),
        F.lit(None).cast("struct<city_tier:string,occupation_type:string>").alias("_version"),
    )
    versions = history.select(
        INVESTOR,
        F.col("valid_from").alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("date").alias(MONTH),
        F.lit(None).cast("string").alias("panel_city_tier"),
        F.lit(None).cast("string").alias("panel_occupation"),
        F.struct("city_tier", "occupation_type").alias("_version"),
    )
    w = Window.partitionBy(INVESTOR).orderBy("_t", "_kind")
    before = F.last("_version", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earliest = F.first("_version", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    matched = (
        rows.unionByName(versions)
        .withColumn("_v", F.coalesce(before, earliest))
        .filter(F.col("_kind") == 0)
        .select(
            INVESTOR,
            MONTH,
            "panel_city_tier",
            F.col("_v.city_tier").alias("profile_city_tier"),
            "panel_occupation",
            F.col("_v.occupation_type").alias("profile_occupation"),
        )
    )
    return matched.filter(
        ~F.col("panel_city_tier").eqNullSafe(F.col("profile_city_tier"))
        | ~F.col("panel_occupation").eqNullSafe(F.col("profile_occupation"))
    )


def scheme_switch_report(panel: DataFrame) -> DataFrame:
    """Every month in which an investor's scheme code differs from the previous row's.

    One-scheme-per-investor summaries count a switching investor under two
    schemes; this lists the switches so their effect can be sized.  The lag
    runs over the panel's investor partitioning, and ``switch_number`` counts
    the investor's switches up to the row.
    """
    w = investor_window()
    previous = F.lag("scheme_code").over(w)
    switched = (
        panel.select(INVESTOR, MONTH, "scheme_code", "sebi_category")
        .withColumn("from_scheme_code", previous)
        .withColumn("_switch", F.col("from_scheme_code").isNotNull() & (F.col("from_scheme_code") != F.col("scheme_code")))
        .withColumn("switch_number", F.sum(F.col("_switch").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    )
    return switched.filter("_switch").select(
        INVESTOR,
        MONTH,
        "from_scheme_code",
        F.col("scheme_code").alias("to_scheme_code"),
        "sebi_category",
        F.col("switch_number").cast("int").alias("switch_number"),
    )


def lapse_reactivation_report(panel: DataFrame) -> DataFrame:
    """Investors flagged as lapsed by the registrar who still have rows, and payments, after the lapse month.

    The lapse month is the earliest date on the investor's flagged rows.  The
    rows after it are what the panel keeps beyond the lapse; an investor is
    reported when at least one of them is 'Paid'.  The lapse month is an
    unordered window over the investor partitioning, and the counts are one
    aggregate keyed by investor on the same partitioning, so nothing shuffles.
    """
    lapse = F.min(F.when(F.col("discontinued") == 1, F.col("discontinuation_date"))).over(Window.partitionBy(INVESTOR))
    after = panel.withColumn("lapse_month", lapse).filter(F.col(MONTH) > F.col("lapse_month"))
    paid = F.col("payment_status") == PAID
    per = after.groupBy(INVESTOR, "lapse_month").agg(
        F.count(F.lit(1)).alias("rows_after_lapse"),
        F.count_if(paid).alias("paid_after_lapse"),
        F.count_if(F.col("payment_status") == MISSED).alias("missed_after_lapse"),
        F.min(F.when(paid, F.col(MONTH))).alias("first_paid_after_lapse"),
        F.max(MONTH).alias("last_month"),
        F.coalesce(F.sum(F.when(paid, F.col("sip_amount"))), F.lit(0)).cast("bigint").alias("paid_amount_after_lapse"),
    )
    return per.filter(F.col("paid_after_lapse") > 0)
