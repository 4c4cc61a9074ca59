"""The investor dimension: the current profile and its dated version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.exprs import PAID, normalize_tier
from lapsewise.operators.common import INVESTOR, MONTH, with_miss_runs

PROFILE_COLUMNS = (
    "investor_id",
    "registered_on",
    "birth_year",
    "city_tier",
    "occupation_type",
    "kyc_status",
    "email",
    "updated_at",
)
# The attributes whose change makes a new version.
VERSION_ATTRIBUTES = ("registered_on", "birth_year", "city_tier", "occupation_type", "kyc_status", "email")


# The tie order among versions of one instant: these columns ascending, NULLs first.
TIE_COLUMNS = tuple(c for c in PROFILE_COLUMNS if c not in ("investor_id", "updated_at"))


def resolve_versions(log: DataFrame) -> DataFrame:
    """One row per (investor, updated_at) as delivered: copies collapse and ties keep the smallest row.

    The tie rule is a total order on the raw values, so the choice does not
    depend on how the log was split into batches or in which order they came.
    It is the minimum of the row as a struct (fields compared in order, NULL
    lowest), an aggregate that combines map-side: a hot group of copies of one
    instant collapses before the shuffle instead of landing in one task.
    """
    picked = log.groupBy("investor_id", "updated_at").agg(F.min(F.struct(*TIE_COLUMNS)).alias("_v"))
    return picked.select(*[F.col(f"_v.{c}").alias(c) if c in TIE_COLUMNS else c for c in PROFILE_COLUMNS])


def latest_versions(log: DataFrame) -> DataFrame:
    """Each investor's latest version as delivered."""
    rest = [c for c in PROFILE_COLUMNS if c != "investor_id"]
    latest = resolve_versions(log).groupBy("investor_id").agg(F.max_by(F.struct(*rest), "updated_at").alias("_p"))
    return latest.select("investor_id", *[F.col(f"_p.{c}").alias(c) for c in rest])


def current_investor_profile(log: DataFrame) -> DataFrame:
    """Each investor's latest profile version, the tier normalized.

    The versions of each instant are resolved first, so the latest instant
    holds one row, taken with ``max_by``; both steps are aggregates with
    map-side combine, so an investor with a long log never lands whole in one
    task.
    """
    return latest_versions(log).withColumn("city_tier", normalize_tier("city_tier"))


def date_versions(versions: DataFrame) -> DataFrame:
    """Adds to each version whether it changed anything (``changed``) and until when it held (``valid_to``).

    A version that repeats the one before it in every attribute, NULLs equal, changes
    nothing.  One that does holds until the next that does, and the last for good.
    """
    order = Window.partitionBy("investor_id").orderBy("updated_at")
    attributes = F.struct(*[(normalize_tier(c) if c == "city_tier" else F.col(c)).alias(c) for c in VERSION_ATTRIBUTES])
    later = Window.partitionBy("investor_id").orderBy(F.desc("updated_at")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        versions.withColumn("_now", attributes)
        .withColumn("changed", ~F.col("_now").eqNullSafe(F.lag("_now").over(order)))
        .withColumn("valid_to", F.last(F.when(F.col("changed"), F.col("updated_at")), ignorenulls=True).over(later))
        .drop("_now")
    )


def dated_profiles(dated: DataFrame) -> DataFrame:
    """The versions that changed something, with validity intervals; the last of an investor is current."""
    return dated.filter("changed").select(
        "investor_id",
        F.col("updated_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *[(normalize_tier(c) if c == "city_tier" else F.col(c)).alias(c) for c in VERSION_ATTRIBUTES],
    )


def investor_profile_history(log: DataFrame) -> DataFrame:
    """Profile versions with validity intervals (type-2 history), straight from the whole log.

    Copies of an instant collapse before the rows of an investor meet, and the
    windows over these keep only a few values at a time, however long the log.
    """
    return dated_profiles(date_versions(resolve_versions(log)))


def acquisition_funnel(profiles: DataFrame, panel: DataFrame, k: int = 3, year: int = 12) -> DataFrame:
    """Per month of registration: investors registered, started, with a year of payments, and lapsed.

    A year is ``year`` paid instalments, consecutive or not.  ``mean_days_to_start``
    runs from the registration to the first instalment month of those who started.
    """
    plans = with_miss_runs(panel).groupBy(INVESTOR).agg(
        F.min(MONTH).alias("first"), F.count_if(F.col("payment_status") == PAID).alias("paid"), (F.max("miss_run") >= k).alias("lapsed")
    )
    return (
        profiles.select(INVESTOR, "registered_on")
        .join(plans, INVESTOR, "left")
        .groupBy(F.trunc("registered_on", "month").alias("registration_month"))
        .agg(
            F.count("*").alias("registered"),
            F.count("first").alias("started"),
            F.count_if(F.col("paid") >= year).alias("paid_a_year"),
            F.count_if("lapsed").alias("lapsed"),
            F.avg(F.datediff("first", "registered_on")).alias("mean_days_to_start"),
        )
        .orderBy("registration_month")
    )
