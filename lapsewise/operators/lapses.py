"""Deriving lapse labels from payment histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.operators.common import INVESTOR, MONTH, investor_window
from lapsewise.schema import PANEL_COLUMNS
from lapsewise.functions.exprs import is_missed

#: Panel columns that ``label_lapses`` derives; what a panel holds there plays no part.
LABEL_COLUMNS = ("tenure_months", "discontinued", "discontinuation_date")


def label_lapses(panel: DataFrame, k: int = 3, truncate: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Applies the k-consecutive-miss lapse rule to each investor's history.

    The lapse row is the first row that completes ``k`` adjacent 'Missed' rows;
    a skipped calendar month does not break a run, a 'Paid' or NULL status does.
    ``tenure_months`` becomes the row position, ``discontinued`` is 1 on every
    row of a lapsing investor and ``discontinuation_date`` is the lapse month.
    With ``truncate`` the rows after the lapse are dropped.  ``keep`` names further
    columns to carry along.  The registrar's own
    flag and date play no part.

    One ordered window pass counts the misses in the trailing ``k`` rows, and an
    unordered window over the same partition finds the first row where that count
    reaches ``k``; both share the panel's investor partitioning and sort.
    """
    w = investor_window()
    trailing = w.rowsBetween(1 - k, 0)
    whole = Window.partitionBy(INVESTOR)
    staged = (
        panel.withColumn("_pos", F.row_number().over(w))
        .withColumn("_hits", F.sum(is_missed()).over(trailing))
        .withColumn("_lapse_pos", F.min(F.when(F.col("_hits") == k, F.col("_pos"))).over(whole))
        .withColumn("_lapse_month", F.min(F.when(F.col("_hits") == k, F.col(MONTH))).over(whole))
    )
    if truncate:
        staged = staged.filter(F.col("_lapse_pos").isNull() | (F.col("_pos") <= F.col("_lapse_pos")))
    derived = {
        "tenure_months": F.col("_pos").cast("int"),
        "discontinued": F.when(F.col("_lapse_pos").isNotNull(), F.lit(1)).otherwise(F.lit(0)),
        "discontinuation_date": F.col("_lapse_month"),
    }
    return staged.select(*[derived.get(c, F.col(c)).alias(c) for c in PANEL_COLUMNS], *keep)
