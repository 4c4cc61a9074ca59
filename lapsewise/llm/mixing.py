"""Interleaving of sources by target weights, scheduled by merging pairs of sequences.

The two lightest sources are merged into one sequence, which takes part in later
merges like a source of their joint weight, until a single sequence is left.
Each merge keeps its two sides within half a document of their shares, and what
a source inherits from later merges shrinks with its share in them.  So every
source stays within two documents of its target after any number of documents.
A document's place follows from its number within the source alone; nothing
is rounded to a cycle and no schedule is stored.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.operators.ranking import global_positions

#: Documents in a block.
BLOCK_ROWS = 16
#: Target weights are source sizes to this power unless weights are given: small sources come up more often early on.
TEMPER = 0.7

_MERGES = pa.list_(pa.struct([("step", pa.float64()), ("late", pa.bool_())]))


def merges(weights: list[float]) -> list[list[dict]]:
    """The merges that each source goes through, from its own up to the last.

    ``step`` is the weight of the merged sequence over that of the source's side,
    ``late`` tells the second side from the first.  A weight of 0 counts as a
    trillionth of all.
    """
    least = sum(weights) * 1e-12 or 1.0
    heap = [(max(w, least), i) for i, w in enumerate(weights)]
    heapq.heapify(heap)
    above = {}
    for merged in range(len(weights), 2 * len(weights) - 1):
        sides = heapq.heappop(heap), heapq.heappop(heap)
        both = sides[0][0] + sides[1][0]
        heapq.heappush(heap, (both, merged))
        for late, (weight, side) in enumerate(sides):
            above[side] = merged, {"step": both / weight, "late": bool(late)}
    found = []
    for at in range(len(weights)):
        found.append([])
        while at in above:
            at, merge = above[at]
            found[-1].append(merge)
    return found


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """The order in which to read all documents so that sources keep their target weights.

    Returns id, source, ``block`` (number within the source), ``slot`` (the
    document's place if no source ever ran out) and ``position`` (0, 1, ... over
    all rows).  Documents of a source are dealt to blocks in a repeatable random
    order.  Every document comes exactly once: a source that has run out leaves
    its slots to the others, which keep their weights among each other.  NULL is
    a source like any other; repeated ids follow each other within their source.
    Sources that ``weights`` leaves out get the smallest weight given.
    """
    rows = docs.select(docs[id_col].alias(id_col), docs[source_col].alias("_source"))
    keyed = rows.select(id_col, F.struct("_source").alias("_source"), F.xxhash64(id_col).alias("_shuffle"))
    at = global_positions(keyed, [F.col("_source"), F.col("_shuffle"), F.col(id_col)]).select(id_col, "_source", "_position")
    sizes = at.groupBy("_source").agg(F.min("_position").alias("_first"), F.count("*").alias("_rows"))
    if weights:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        weight = F.coalesce(given[F.col("_source._source")], F.lit(float(min(weights.values()))))
    else:
        weight = F.pow("_rows", F.lit(TEMPER))
    # One row for each source, however many documents there are.
    found = sizes.select("_source", "_first", weight.cast("double").alias("_weight")).toArrow()
    found = found.append_column("_merges", pa.array(merges(found["_weight"].to_pylist()), _MERGES))
    starts = docs.sparkSession.createDataFrame(found.drop_columns("_weight"))
    slot = """aggregate(_merges, _position - _first, (n, m) ->
        if(m.late, floor((n + 0.5D) * m.step), ceil((n + 0.5D) * m.step) - 1))"""
    placed = at.join(F.broadcast(starts), "_source").select(
        id_col,
        F.col("_source._source").alias(source_col),
        F.expr(f"(_position - _first) div {block_rows}").alias("block"),
        F.expr(slot).alias("slot"),
        F.col("_position").alias("_within"),
    )
    return global_positions(placed, [F.col("slot"), F.col("_within")]).select(
        id_col, source_col, "block", "slot", (F.col("_position") - 1).alias("position")
    )


def mixed_documents(docs: DataFrame, weights: dict[str, float] | None = None, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """The documents themselves in mixed order, ready to be written; all columns and rows are kept.

    Copies of an id in one source are placed together.
    """
    ids = docs.select(id_col, source_col).distinct()
    order = mix_sources(ids, weights, id_col, source_col).select(F.col(id_col).alias("_id"), F.col(source_col).alias("_from"), F.col("position").alias("_at"))
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_row"))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = packed.join(order, packed["_row"][id_col].eqNullSafe(order["_id"]) & packed["_row"][source_col].eqNullSafe(order["_from"]))
    return joined.repartitionByRange(n, "_at").sortWithinPartitions("_at").select("_row.*")
