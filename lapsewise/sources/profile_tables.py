"""The investor dimension as two tables that batches of the change log are merged into.

Both hold the values as delivered, since ties between versions go by these; the city
tier is normalized when a table is read.  They are partitioned by a hash of the
investor, so a merge rewrites only the parts that its investors are in.  Whatever the
batches, late, repeated or out of order, the tables end up the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsewise.functions.exprs import normalize_tier
from lapsewise.operators.profiles import PROFILE_COLUMNS, date_versions, dated_profiles, latest_versions, resolve_versions
from lapsewise.schema import TABLE_SCHEMAS
from lapsewise.sources.tables import merge_partitions, read_partitioned

#: Parts that the investors are dealt into.
PARTS = 16
_CURRENT = T.StructType([TABLE_SCHEMAS["investors"][c] for c in PROFILE_COLUMNS] + [T.StructField("part", T.IntegerType())])
_HISTORY = T.StructType([*_CURRENT, T.StructField("changed", T.BooleanType()), T.StructField("valid_to", T.TimestampType())])


def _with_part(log: DataFrame, parts: int) -> DataFrame:
    return log.select(*PROFILE_COLUMNS, F.pmod(F.xxhash64("investor_id"), F.lit(parts)).cast("int").alias("part"))


def merge_current_profiles(batch: DataFrame, path: str, parts: int = PARTS) -> None:
    """Merges a batch of the log into the table of latest versions at ``path``, one row per investor."""
    merge_partitions(_with_part(batch, parts), path, "part", ("investor_id",), lambda rows: _with_part(latest_versions(rows), parts), _CURRENT, tuple(_CURRENT.names))


def read_current_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Each investor's latest profile."""
    return read_partitioned(spark, path, _CURRENT, PROFILE_COLUMNS).withColumn("city_tier", normalize_tier("city_tier"))


def merge_profile_history(batch: DataFrame, path: str, parts: int = PARTS) -> None:
    """Merges a batch of the log into the history at ``path``, closing the versions that its own replace.

    Versions that change nothing are stored as well, marked as such: one that arrives
    late may come between them and the version that they repeat.
    """
    none = {"changed": F.lit(None).cast("boolean"), "valid_to": F.lit(None).cast("timestamp")}
    dated = lambda rows: date_versions(_with_part(resolve_versions(rows), parts))
    merge_partitions(_with_part(batch, parts).withColumns(none), path, "part", ("investor_id",), dated, _HISTORY, tuple(_HISTORY.names))


def read_profile_history(spark: SparkSession, path: str) -> DataFrame:
    """The profile versions that changed something, with the time in which each was valid."""
    return dated_profiles(read_partitioned(spark, path, _HISTORY, tuple(_HISTORY.names)))
