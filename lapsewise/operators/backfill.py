"""Filling gaps of the clean panel from a second source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.operators.common import INVESTOR, MONTH
from lapsewise.operators.lapses import LABEL_COLUMNS, label_lapses
from lapsewise.schema import PANEL_COLUMNS
from lapsewise.sources.feed import normalized_feed_columns


def backfill_panel(panel: DataFrame, exports: DataFrame) -> DataFrame:
    """The panel joined with export rows for missing investors and months, lapses labelled anew.

    The panel's row of an investor and month always wins.  Of several export rows
    that with the greatest ``source_file``, then ``line_number`` counts; those without
    an investor or month are left out.  ``source`` says where a row comes from: 'feed'
    or 'export'.  Both sides are already spread by investor and month when they
    meet, so the join itself moves nothing.  The columns that the labelling derives
    are left out from the start, so no shuffle carries their old values.
    """
    keys = [INVESTOR, MONTH]
    rest = [c for c in PANEL_COLUMNS if c not in (*keys, *LABEL_COLUMNS)]
    dated = exports.filter(F.col(INVESTOR).isNotNull() & F.col(MONTH).isNotNull()).withColumn("received_at", F.lit(None).cast("timestamp"))
    clean = dated.select("source_file", "line_number", *normalized_feed_columns(dated))
    last = clean.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct("source_file", "line_number")).alias("_export"))
    both = panel.select(*keys, F.struct(*rest).alias("_feed")).join(last, keys, "full")
    row = F.coalesce("_feed", "_export")
    joined = both.select(*keys, *[row[c].alias(c) for c in rest], F.when(F.col("_feed").isNull(), "export").otherwise("feed").alias("source"))
    return label_lapses(joined, keep=("source",))
