"""Windows and per-investor building blocks shared by the analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lapsewise.functions.exprs import MISSED, is_missed

INVESTOR = "investor_id"
MONTH = "month_date"


def investor_window(entity: str = INVESTOR, order: str = MONTH) -> WindowSpec:
    """Each entity's rows in month order: the payment time series."""
    return Window.partitionBy(entity).orderBy(order)


def running(spec: WindowSpec) -> WindowSpec:
    """The frame from the first row up to the current one."""
    return spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_miss_runs(panel: DataFrame, status: str = "payment_status") -> DataFrame:
    """Adds ``_pos`` (1-based row position), ``_missed`` (0/1) and ``miss_run``.

    ``miss_run`` is the length of the block of adjacent 'Missed' rows that ends
    at the row, 0 when the row itself is not 'Missed'.  It is the position minus
    the position of the latest non-missed row so far, so one ordered window pass
    gives every run length without grouping runs.
    """
    w = investor_window()
    pos = F.row_number().over(w)
    missed = F.col(status) == MISSED
    last_break = F.max(F.when(~F.coalesce(missed, F.lit(False)), F.col("_pos"))).over(running(w))
    return (
        panel.withColumn("_pos", pos)
        .withColumn("_missed", is_missed(status))
        .withColumn("miss_run", (F.col("_pos") - F.coalesce(last_break, F.lit(0))) * F.col("_missed"))
    )


def lapse_rows(panel: DataFrame, flag: str = "discontinued", lapse_date: str = "discontinuation_date") -> DataFrame:
    """Rows flagged as lapsed whose month is the lapse month."""
    return panel.filter((F.col(flag) == 1) & (F.col(MONTH) == F.col(lapse_date)))


def investor_flag(panel: DataFrame, by: tuple[str, ...] = (), flag: str = "discontinued") -> DataFrame:
    """One row per investor and attribute values with the largest flag (NULL if all NULL)."""
    return panel.groupBy(INVESTOR, *by).agg(F.max(flag).alias("flag"))
