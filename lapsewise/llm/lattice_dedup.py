"""Near-duplicate vectors by lattice hashing, verified by cosine.

Random projections of a vector are decoded to points of the E8 lattice, two
blocks of eight dimensions for each table.  A vector is posted to its own cell and
to the neighbouring cells closest to it.  Vectors that meet in a cell are compared
in blocks of bounded size; what leaves a block is one row for each vector, never a
row for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.llm import e8
from lapsewise.llm.links import components
from lapsewise.session import checkpoint_root

COSINE = 0.93
#: Lattice blocks that make up a cell, tables, and neighbouring cells probed in each block.
BLOCKS, TABLES, PROBES = 2, 8, 3
#: Mean distance of two unit vectors at right angles, in lattice units.
SPREAD = 2.0
#: Vectors in one chunk of a group; a comparison holds two chunks.
CHUNK = 1024
SEED = 20


def cells(vectors: np.ndarray) -> np.ndarray:
    """For each unit vector the cells that it is posted to, as hashes with the table mixed in."""
    size = vectors.shape[1]
    out, turn = [], np.random.default_rng(SEED)
    shell = e8.neighbours()
    weights = turn.integers(1, 1 << 62, (BLOCKS, 8)) | 1
    for table in range(TABLES):
        basis = turn.normal(size=(size, 8 * BLOCKS)) * SPREAD / np.sqrt(2 * 8)
        at = vectors @ basis
        own, near = [], []
        for b in range(BLOCKS):
            x = at[:, 8 * b : 8 * b + 8]
            home = e8.closest(x)
            # |x - (home + n) / 2|^2 differs between neighbours n by |n|^2 / 4 - (x - home / 2) n alone, and all |n| are equal.
            order = np.argpartition(-((x - home / 2) @ shell.T), PROBES, axis=1)[:, :PROBES]
            own.append(home @ weights[b])
            near.append(shell[order] @ weights[b])
        base = sum(own)
        probes = [base, *[base + near[b][:, p] for b in range(BLOCKS) for p in range(PROBES)]]
        out.append(np.stack(probes, 1) * 31 + table)
    return np.concatenate(out, 1)


def _unit(vectors: pa.Array) -> np.ndarray:
    """The rows of a list column, of one length, as unit vectors in double precision."""
    found = np.stack(vectors.to_numpy(zero_copy_only=False)).astype(np.float64)
    found /= np.abs(found).max(axis=1)[:, None]
    return found / np.linalg.norm(found, axis=1)[:, None]


def _post_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    with np.errstate(over="ignore"):
        for batch in batches:
            sizes = batch.value_lengths().to_numpy()
            out = np.zeros((len(batch), TABLES * (1 + BLOCKS * PROBES)), np.int64)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                out[at] = cells(_unit(batch.take(pa.array(at))))
            yield pa.array(list(out), pa.list_(pa.int64()))


def _groups(rows: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The ids, unit vectors and sides of each group in a frame."""
    rows = rows.sort_values(["label", "key", "i", "j"], kind="stable")
    same = (rows[["label", "key", "i", "j"]].to_numpy()[1:] == rows[["label", "key", "i", "j"]].to_numpy()[:-1]).all(axis=1)
    for part in np.split(np.arange(len(rows)), np.flatnonzero(~same) + 1):
        own = rows.iloc[part]
        sizes = own["vector"].map(len).to_numpy()
        for size in np.unique(sizes):
            at = own[sizes == size]
            yield at["id"].to_numpy(), _unit(pa.array(at["vector"])), at["side"].to_numpy()


def _join_groups(rows: pd.DataFrame) -> pd.DataFrame:
    """Links each vector of a group to the smallest id of the vectors that it is joined to there."""
    ids, roots = [], []
    for own, unit, _ in _groups(rows):
        linked = unit @ unit.T >= COSINE
        root = own.copy()
        while True:
            least = np.where(linked, root[None, :], np.iinfo(np.int64).max).min(axis=1)
            least = np.minimum(least, root)
            if (least == root).all():
                break
            root = least
        ids.append(own[own != root])
        roots.append(root[own != root])
    return pd.DataFrame({"a": np.concatenate(ids), "b": np.concatenate(roots)}).drop_duplicates()


def _count_groups(rows: pd.DataFrame) -> pd.DataFrame:
    """Counts the links of each vector with the vectors on the other side of its group."""
    ids, counts = [], []
    for own, unit, side in _groups(rows):
        if side.any():
            a, b = side == 0, side == 1
            linked = unit[a] @ unit[b].T >= COSINE
            ids += [own[a], own[b]]
            counts += [linked.sum(axis=1), linked.sum(axis=0)]
        else:
            ids.append(own)
            counts.append((unit @ unit.T >= COSINE).sum(axis=1) - 1)
    return pd.DataFrame({"id": np.concatenate(ids), "n": np.concatenate(counts)})


def _in_blocks(groups: DataFrame, vectors: DataFrame, task, schema: str) -> DataFrame:
    """Runs ``task`` over all pairs of chunks of each group (label, key, id).

    A group of up to CHUNK vectors is one block.  A larger one is dealt into
    chunks, and each two chunks meet in a block of their own, so memory stays
    bounded and many tasks share one large group.  Blocks are then packed by hash.
    """
    sizes = groups.groupBy("label", "key").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"), F.count("*").alias("size"))
    sizes = sizes.filter("size > 1").drop("size").checkpoint()
    dealt = groups.join(sizes, ["label", "key"]).withColumn("own", F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int"))
    meets = F.transform(
        F.sequence(F.lit(0), F.col("chunks") - 1),
        lambda other: F.struct(F.least("own", other).alias("i"), F.greatest("own", other).alias("j"), (F.col("own") > other).cast("int").alias("side")),
    )
    blocks = dealt.select("label", "key", "id", F.explode(meets).alias("m")).select("label", "key", "id", "m.*")
    packs = max(1, blocks.count() // (2 * CHUNK))
    packed = blocks.join(vectors, "id").withColumn("pack", F.pmod(F.xxhash64("label", "key", "i", "j"), F.lit(packs)))
    return packed.groupBy("pack").applyInPandas(task, schema)


def near_duplicates(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Links of each vector with those of its label at a cosine of COSINE or more.

    Returns the id, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest id reachable by links) and ``kept`` (whether that is its own).  A
    vector that is NULL, all zero, or holds a NULL or a number that is not finite
    links with nothing; so does one without a label or of another length.  Ids are
    unique integers.

    The lattice finds the components.  All links lie inside components, so the
    links are then counted by comparing each component's vectors in blocks.
    """
    checkpoint_root(rows.sparkSession)
    every = rows.select(rows[id_col].cast("long").alias("id"), rows[label_col].alias("label"), rows[vector_col].alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("vector", lambda x: x != 0)
    valid = every.filter(F.col("label").isNotNull() & F.col("vector").isNotNull() & sound)
    vectors = valid.select("id", "vector")
    post = F.arrow_udf(_post_batches, "array<bigint>")
    posted = valid.select("id", "label", F.explode(F.array_distinct(post("vector"))).alias("key")).checkpoint()
    links = _in_blocks(posted, vectors, _join_groups, "a long, b long").distinct()
    found = components(links).checkpoint()
    grouped = found.select(F.col("node").alias("id"), F.col("component").alias("key")).withColumn("label", F.lit(0))
    counts = _in_blocks(grouped, vectors, _count_groups, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return (
        every.select("id")
        .join(counts, "id", "left")
        .join(found.withColumnRenamed("node", "id"), "id", "left")
        .select(F.col("id").alias(id_col), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.col(id_col) == F.col("component_id"))
    )
