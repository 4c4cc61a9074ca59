"""What plans have earned: scheme prices, yearly returns of investors, and schemes against their peers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.exprs import PAID
from lapsewise.operators.common import INVESTOR, MONTH
from lapsewise.operators.lapses import label_lapses
from lapsewise.session import scratch_path

#: Halvings of the interval that holds a return; beyond about 60 a double no longer changes.
HALVINGS = 60


def scheme_prices(panel: DataFrame) -> DataFrame:
    """Each scheme's mean unit price per month (``price``), and its latest one (``last_price``).

    Prices of 0 or less, NaN and infinite ones don't count; a month without any has
    a NULL price.  There is one row per scheme and month.  They are kept as a table
    in the shared folder, so that joins know its size before they are planned.
    """
    nav = F.col("nav_value")
    valid = F.when((nav > 0) & ~F.isnan(nav) & (nav < float("inf")), nav)
    monthly = panel.groupBy("scheme_code", MONTH).agg(F.avg(valid).alias("price"))
    priced_month = F.when(F.col("price").isNotNull(), F.col(MONTH))
    latest = F.max_by("price", priced_month).over(Window.partitionBy("scheme_code"))
    path = scratch_path(panel.sparkSession, "scheme-prices")
    monthly.withColumn("last_price", latest).write.parquet(path)
    return panel.sparkSession.read.parquet(path)


def yearly_return(flows: Column, worth: Column) -> Column:
    """The rate r > -1 at which payments grow to ``worth``; NULL if there is none or any would do.

    ``flows`` is an array of (amount, years) with positive amounts.  With u = ln(1 + r)
    the payments are worth the sum of amount * exp(years * u), which grows with u.
    Payments of today (0 years) keep their amount; what the others have to reach,
    relative to their own sum, bounds u by their shortest and longest times.  Halving
    that interval gives u.
    """
    older = F.filter(flows, lambda f: f["years"] > 0)
    total = lambda items, u=None: F.aggregate(items, F.lit(0.0), lambda a, f: a + f["amount"] * (F.lit(1.0) if u is None else F.exp(f["years"] * u)))
    times = F.transform(older, lambda f: f["years"])
    wanted = worth - total(F.filter(flows, lambda f: f["years"] == 0))
    growth = F.log(wanted / total(older))
    ends = F.array(growth / F.array_min(times), growth / F.array_max(times))
    start = F.struct(F.array_min(ends).alias("low"), F.array_max(ends).alias("high"), wanted.alias("wanted"), older.alias("older"))

    def halve(s: Column, _: Column) -> Column:
        middle = (s["low"] + s["high"]) / 2
        short = total(s["older"], middle) < s["wanted"]
        return F.struct(
            F.when(short, middle).otherwise(s["low"]).alias("low"),
            F.when(short, s["high"]).otherwise(middle).alias("high"),
            s["wanted"].alias("wanted"),
            s["older"].alias("older"),
        )

    found = F.aggregate(F.sequence(F.lit(1), F.lit(HALVINGS)), start, halve, lambda s: F.expm1((s["low"] + s["high"]) / 2))
    return F.when((F.size(older) > 0) & (wanted > 0), found)


def plan_returns(panel: DataFrame) -> DataFrame:
    """Per investor: the sum paid in, what it is worth now and the yearly return in per cent.

    A paid row buys units at the scheme's price of its month; units are worth the
    scheme's latest price.  Payments grow until the panel's latest month, by the
    actual number of days and years of 365.  Investors without a purchase have no
    row.  An investor has at most one payment per month, so the payments listed for
    each stay few.
    """
    prices = scheme_prices(panel)
    end = prices.agg(F.max(MONTH)).scalar()
    bought = (F.col("payment_status") == PAID) & (F.col("sip_amount") > 0) & F.col("price").isNotNull()
    flow = F.struct(F.col("sip_amount").cast("double").alias("amount"), (F.datediff(end, F.col(MONTH)) / F.lit(365.0)).alias("years"))
    per_investor = (
        panel.join(prices, ["scheme_code", MONTH], "left")
        .groupBy(INVESTOR)
        .agg(
            F.sum(F.when(bought, F.col("sip_amount"))).alias("invested_amount"),
            F.sum(F.when(bought, F.col("sip_amount") / F.col("price") * F.col("last_price"))).alias("current_value"),
            F.collect_list(F.when(bought, flow)).alias("flows"),
            F.max("discontinued").alias("discontinued"),
        )
        .filter(F.col("invested_amount").isNotNull())
    )
    rate = yearly_return(F.col("flows"), F.col("current_value"))
    return per_investor.select(INVESTOR, "invested_amount", "current_value", (F.lit(100.0) * rate).alias("annual_return_pct"), "discontinued")


def scheme_review(panel: DataFrame, schemes: DataFrame) -> DataFrame:
    """Each scheme's churn, fee and yearly price growth beside the means of its category peers.

    Peers are the other schemes of the category that have panel rows; measures that
    are NULL stay out of their mean, which is NULL if none is left.  Growth runs from
    the first to the last priced month and needs two different ones.
    """
    holders = panel.groupBy("scheme_code", INVESTOR).agg(F.max(F.coalesce(F.col("discontinued") == 1, F.lit(False))).alias("churned"))
    churn = holders.groupBy("scheme_code").agg(
        F.count("*").alias("investors"), (F.lit(100.0) * F.count_if("churned") / F.count("*")).alias("churn_rate_pct")
    )
    priced = scheme_prices(panel).filter("price IS NOT NULL").groupBy("scheme_code").agg(
        F.min_by("price", MONTH).alias("first_price"), F.max("last_price").alias("last_price"), F.min(MONTH).alias("first"), F.max(MONTH).alias("last")
    )
    months = F.round(F.months_between("last", "first"))
    growth = F.when(months > 0, F.lit(100.0) * (F.pow(F.col("last_price") / F.col("first_price"), F.lit(12.0) / months) - 1))
    measures = ("churn_rate_pct", "expense_ratio_pct", "annual_return_pct")
    reviewed = (
        schemes.select("scheme_code", "sebi_category", "expense_ratio_pct")
        .join(churn, "scheme_code")
        .join(priced.select("scheme_code", growth.alias("annual_return_pct")), "scheme_code", "left")
        .select("scheme_code", "sebi_category", "investors", *measures)
    )
    # The sums before and behind a scheme leave it out without subtracting it, which would cost digits.
    category = Window.partitionBy("sebi_category").orderBy("scheme_code")
    sides = (category.rowsBetween(Window.unboundedPreceding, -1), category.rowsBetween(1, Window.unboundedFollowing))

    def peer_mean(measure: str) -> Column:
        (a, m), (b, n) = [(F.coalesce(F.sum(measure).over(w), F.lit(0.0)), F.count(measure).over(w)) for w in sides]
        return F.when(m + n > 0, (a + b) / (m + n)).alias(f"peer_{measure}")

    return reviewed.select("*", *map(peer_mean, measures))


def scheme_asset_ledger(panel: DataFrame) -> DataFrame:
    """Each scheme's assets month by month: money paid in, price gains, closing value and the part of lapsed investors.

    Paid rows buy units as in ``plan_returns`` and nothing is sold.  A scheme has a row for
    every month from its first purchase to the panel's last month; a month without a
    price takes the latest earlier one.  Units belong to the lapsed part from the
    month of the lapse, or of the purchase if that is later.  Purchases are summed by
    scheme and month before anything is carried forward.
    """
    prices = scheme_prices(panel)
    end = prices.agg(F.max(MONTH)).scalar()
    bought = (
        label_lapses(panel, truncate=False)
        .filter((F.col("payment_status") == PAID) & (F.col("sip_amount") > 0))
        .join(prices.filter("price IS NOT NULL"), ["scheme_code", MONTH])
        .withColumn("units", F.col("sip_amount") / F.col("price"))
        .withColumn("lapsed_from", F.when(F.col("discontinuation_date").isNotNull(), F.greatest(MONTH, "discontinuation_date")))
    )
    flow = lambda month, amount, units, lapsed: F.struct(
        F.col(month).alias("month"), amount.cast("long").alias("paid_in"), units.alias("units"), lapsed.alias("lapsed_units")
    )
    none = F.lit(0.0)
    flows = F.array(flow(MONTH, F.col("sip_amount"), F.col("units"), none), flow("lapsed_from", F.lit(0), none, F.col("units")))
    monthly = bought.select("scheme_code", F.inline(flows)).filter("month IS NOT NULL").groupBy("scheme_code", "month")
    monthly = monthly.agg(*[F.sum(c).alias(c) for c in ("paid_in", "units", "lapsed_units")])
    calendar = monthly.groupBy("scheme_code").agg(F.min("month").alias("first"))
    calendar = calendar.select("scheme_code", F.explode(F.sequence("first", end, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    in_order = Window.partitionBy("scheme_code").orderBy("month")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    held = (
        calendar.join(monthly, ["scheme_code", "month"], "left")
        .join(prices.select("scheme_code", F.col(MONTH).alias("month"), "price"), ["scheme_code", "month"], "left")
        .withColumn("price", F.last("price", ignorenulls=True).over(so_far))
        .withColumn("held", F.sum("units").over(so_far))
        .withColumn("lapsed", F.sum("lapsed_units").over(so_far))
    )
    gain = F.lag("held").over(in_order) * (F.col("price") - F.lag("price").over(in_order))
    return held.select(
        "scheme_code",
        "month",
        F.coalesce("paid_in", F.lit(0)).alias("paid_in"),
        F.coalesce(gain, none).alias("price_gain"),
        (F.col("held") * F.col("price")).alias("closing_value"),
        (F.col("lapsed") * F.col("price")).alias("lapsed_value"),
    ).orderBy("scheme_code", "month")
