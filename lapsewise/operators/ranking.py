"""Risk ranks, equal-sized risk tiles and deviations from category benchmarks.

Windows over a handful of categories, or over the whole table, would put a
category or everything into one task.  Each operator here instead works on a
small histogram (counts per category and miss total, or per range partition),
ranks or prefix-sums that, and joins the result back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.exprs import MISSED, pct, round_ratio
from lapsewise.operators.common import INVESTOR, MONTH, lapse_rows


def category_miss_summary(panel: DataFrame) -> DataFrame:
    """One row per (investor, category): missed rows and the largest flag."""
    return panel.groupBy(INVESTOR, "sebi_category").agg(
        F.count_if(F.col("payment_status") == MISSED).alias("total_missed"),
        F.max("discontinued").alias("discontinued"),
    )


def risk_rank_in_category(panel: DataFrame) -> DataFrame:
    """Ranks investors within their category by missed instalments; ties share a rank, gaps follow.

    A rank is one plus the number of investors of the category with more misses.
    It is computed on the histogram of (category, miss total), which has at most
    one row per category and distinct miss total (a miss total never exceeds
    the months in the window), and that table is broadcast back to the
    investor rows.  A window per category would instead put a whole category,
    possibly a third of all investors, into one task.
    """
    from lapsewise.session import checkpoint_root

    checkpoint_root(panel.sparkSession)
    # The summary (one row per investor and category) is checkpointed once, so
    # the panel is scanned and shuffled once for both uses below.
    summary = category_miss_summary(panel).checkpoint()
    hist = summary.groupBy("sebi_category", "total_missed").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("sebi_category").orderBy(F.desc("total_missed")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        "sebi_category",
        "total_missed",
        (F.lit(1) + F.coalesce(F.sum("_n").over(w), F.lit(0))).cast("int").alias("risk_rank_in_category"),
    )
    return summary.join(F.broadcast(ranks), ["sebi_category", "total_missed"], "inner").select(
        INVESTOR, "sebi_category", "total_missed", "discontinued", "risk_rank_in_category"
    ).orderBy("sebi_category", "risk_rank_in_category", INVESTOR)


def ntile_of_position(position: Column, total: Column, n: int) -> Column:
    """The ``ntile(n)`` bucket of 1-based ``position`` among ``total`` rows.

    With z = total div n and m = total mod n, the first m buckets hold z + 1
    rows and the rest z, exactly as SQL's NTILE deals them out.
    """
    z = F.call_function("div", total, F.lit(n))
    m = total % F.lit(n)
    r = position - F.lit(1)
    head = m * (z + F.lit(1))
    return (
        F.when(position <= head, F.call_function("div", r, z + F.lit(1)) + F.lit(1))
        .otherwise(m + F.call_function("div", r - head, F.when(z == 0, F.lit(1)).otherwise(z)) + F.lit(1))
        .cast("int")
    )


def global_positions(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """Adds ``_position``, the 1-based rank of each row under ``order`` (keys must be unique).

    The rows are range-partitioned on the order keys (Spark samples the bounds,
    so heavy ties on a leading key still spread over partitions) and sorted
    within each partition.  ``monotonically_increasing_id`` then holds the
    partition index and the row's index inside it; the rows per partition, a
    table with one row per partition, are prefix-summed and broadcast back.
    The sorted rows are checkpointed to the shared checkpoint folder first, so
    both uses read the very same partitions.
    """
    from lapsewise.session import checkpoint_root

    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    part = F.shiftright(F.col("_mid"), 33)
    local = F.col("_mid") - F.shiftleft(part, 33)
    staged = ranged.withColumn("_part", part).withColumn("_local", local)
    sizes = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.sum("_size").over(Window.partitionBy()).alias("_total"),
    )
    return (
        staged.join(F.broadcast(offsets), "_part")
        .withColumn("_position", F.col("_offset") + F.col("_local") + F.lit(1))
        .drop("_mid", "_part", "_local", "_offset")
    )


def risk_quartiles(panel: DataFrame, n: int = 4) -> DataFrame:
    """Equal-sized groups of (investor, amount) summaries by misses, most misses first.

    Summaries are ordered by total_missed descending, then investor_id and
    sip_amount ascending (NULL first), which makes the tiles repeatable.  Each
    summary's global position comes from ``global_positions``; the NTILE bucket
    is arithmetic on that position, and the per-tile means are rounded exactly.
    """
    summary = panel.groupBy(INVESTOR, "sip_amount").agg(
        F.count_if(F.col("payment_status") == MISSED).alias("total_missed"),
        F.max("discontinued").alias("discontinued"),
    )
    order = [F.col("total_missed").desc(), F.col(INVESTOR).asc(), F.col("sip_amount").asc_nulls_first()]
    positioned = global_positions(summary, order)
    tiles = positioned.withColumn("risk_quartile", ntile_of_position(F.col("_position"), F.col("_total"), n))
    return (
        tiles.groupBy("risk_quartile")
        .agg(
            F.count(F.lit(1)).alias("investor_count"),
            F.sum("total_missed").alias("_missed"),
            F.sum("sip_amount").alias("_amount"),
            F.count("sip_amount").alias("_amounts"),
            F.sum("discontinued").alias("_flags"),
            F.count("discontinued").alias("_flagged"),
        )
        .select(
            "risk_quartile",
            "investor_count",
            round_ratio(F.col("_missed"), F.col("investor_count"), 2).alias("avg_missed_payments"),
            round_ratio(F.col("_amount"), F.col("_amounts"), 0, wide=True).alias("avg_sip_amount"),
            pct(F.col("_flags"), F.col("_flagged")).alias("discontinuation_rate_pct"),
        )
        .orderBy("risk_quartile")
    )


def lapse_tenure_deviation(panel: DataFrame) -> DataFrame:
    """Tenure at lapse against the mean tenure at lapse of the investor's category.

    Repeated (investor, category, tenure) lapse triples count once.  The mean is
    a per-category sum and count, a table of one row per category, broadcast
    back; the deviation subtracts the unrounded mean and is rounded afterwards.
    """
    triples = lapse_rows(panel).select(INVESTOR, "sebi_category", F.col("tenure_months").alias("tenure_at_lapse")).distinct()
    stats = triples.groupBy("sebi_category").agg(F.sum("tenure_at_lapse").alias("_sum"), F.count(F.lit(1)).alias("_cnt"))
    joined = triples.join(F.broadcast(stats), "sebi_category")
    deviation = F.col("tenure_at_lapse").cast("bigint") * F.col("_cnt") - F.col("_sum")
    return joined.select(
        INVESTOR,
        "sebi_category",
        "tenure_at_lapse",
        round_ratio(F.col("_sum"), F.col("_cnt"), 2).alias("avg_category_lapse_tenure"),
        round_ratio(deviation, F.col("_cnt"), 2).alias("deviation_from_category_avg"),
    ).orderBy("deviation_from_category_avg", INVESTOR)
