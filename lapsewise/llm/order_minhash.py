"""Near-duplicate texts by order min-hash, verified by a banded alignment.

A sketch holds a few of a text's five-word shingles, those with the smallest hashes,
in the order in which they stand in the text.  A shingle's n-th occurrence
counts as a shingle of its own, so repeats and moved passages change the sketch.
Texts that agree in any sketch are candidates, and an alignment of their words decides:
one changed word breaks five shingles, but only one place of the alignment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.links import components
from lapsewise.llm.texts import word_hashes
from lapsewise.session import checkpoint_root, scratch_path

#: Words in a shingle.
SHINGLE = 5
#: Least share of the longer text's words that the other one has too, in the same order.
SIMILARITY = 0.8
#: Shingles in a sketch, and sketches of a text.  Texts that share half of their
#: shingles, as with one changed word in 14, agree in a sketch with probability of
#: about 0.5 ** 2, so 16 sketches miss one such pair in 100.
PICKED = 2
SKETCHES = 16
#: Texts and characters in a chunk of a group; a comparison holds two chunks.
CHUNK = 512
CHUNK_CHARS = 1 << 23
#: Words counted at a time.
COLUMNS = 4096

_MIX = np.array([0x9E3779B97F4A7C15 * (2 * i + 1) & (1 << 64) - 1 for i in range(SKETCHES)], np.uint64)[:, None]


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """The labelled shingles of a text's word hashes; a shorter text is one shingle."""
    if not len(words):
        return np.zeros(0, np.uint64)
    n, words = max(1, len(words) - size + 1), words.view(np.uint64)
    found = np.full(n, len(words) if n == 1 else size, np.uint64)
    for i in range(min(size, len(words))):
        found = _mixed(found * np.uint64(31) + words[i : i + n])
    order = np.argsort(found, kind="stable")
    same = np.concatenate([[False], found[order[1:]] == found[order[:-1]]])
    if same.any():
        at = np.arange(n)
        label = np.empty(n, np.uint64)
        label[order] = at - np.maximum.accumulate(np.where(same, 0, at))
        found = np.where(label > 0, _mixed(found + label), found)
    return found


def sketch(found: np.ndarray) -> np.ndarray:
    """The sketches of a text's shingles, one 64-bit number each."""
    keys = _mixed(found * _MIX)
    k = min(PICKED, len(found))
    least = np.argpartition(keys, k - 1, axis=1)[:, :k] if k < len(found) else np.tile(np.arange(k), (SKETCHES, 1))
    out = np.zeros(SKETCHES, np.uint64)
    for at in np.sort(least, axis=1).T:
        out = _mixed(out * np.uint64(31) + found[at])
    return out.view(np.int64)


def aligned_share(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Words that two texts share in order, over the words of the longer one; 0 if below ``least``.

    Texts are given by their word hashes.  At the given share, no more words are
    unmatched on either side than ``band``, so matches further off the diagonal are
    left out.  The alignment goes through ``a`` word by word; ``row`` has a bit for each
    word of ``b`` within the band, which turns to 0 where the longest common
    sequence grows by one.
    """
    size = max(len(a), len(b))
    if not len(a) or min(len(a), len(b)) < least * size:
        return 0.0
    band = int(size * (1 - least)) + 1
    places: dict[int, int] = {}
    common = low = high = row = 0
    for i, word in enumerate(a.tolist()):
        while high < min(len(b), i + band + 1):
            one = int(b[high])
            places[one] = places.get(one, 0) | 1 << high
            row |= 1 << (high - low)
            high += 1
        if i - band > low:
            common += 1 - (row & 1)
            row >>= 1
            low += 1
        match = row & (places.get(word, 0) >> low)
        if match:
            row = ((row + match) | (row - match)) & ((1 << (high - low)) - 1)
    common += high - low - row.bit_count()
    return common / size if common >= least * size else 0.0


def _lists(column: pa.Array) -> list[np.ndarray]:
    """The rows of a list column as arrays."""
    offsets = column.offsets.to_numpy()
    values = column.values.to_numpy(zero_copy_only=False)
    return [values[a:b] for a, b in zip(offsets, offsets[1:])]


def _sketch_batches(words: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in words:
        yield pa.array([sketch(shingles(x)) if len(x) else [] for x in _lists(batch)], pa.list_(pa.int64()))


def _common(texts: list[np.ndarray]) -> np.ndarray:
    """The number of labelled words that each two texts have in common, order aside."""
    which, number, times = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
    column = np.cumsum(times > 1) - 1
    shared = times[number] > 1
    owner, number = owner[shared], column[number[shared]]
    order = np.argsort(number, kind="stable")
    owner, number = owner[order], number[order]
    common = np.zeros((len(texts), len(texts)), np.float32)
    for low in range(0, int(number[-1]) + 1 if len(number) else 0, COLUMNS):
        a, b = np.searchsorted(number, [low, low + COLUMNS])
        held = np.zeros((len(texts), COLUMNS), np.float32)
        held[owner[a:b], number[a:b] - low] = 1
        common += held @ held.T
    return common


def join_texts(texts: list[np.ndarray]) -> np.ndarray:
    """For each text, given by its word hashes, the first text that a chain of likenesses joins it to.

    Two texts can only be alike in order if they have enough words in common,
    so only such pairs are aligned, and of these only pairs not joined already.
    """
    sizes = np.array([len(x) for x in texts])
    common = _common([shingles(x, 1) for x in texts])
    root = np.arange(len(texts))
    for i in range(1, len(texts)):
        near = np.flatnonzero(common[i, :i] >= SIMILARITY * np.maximum(sizes[i], sizes[:i]) - 1e-3)
        while len(near := near[root[near] != root[i]]):
            if aligned_share(texts[i], texts[near[0]]):
                low, high = sorted((root[i], root[near[0]]))
                root[root == high] = low
            near = near[1:]
    return root


def _join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) between the texts of each block; rows come sorted by block."""

    def links() -> pa.RecordBatch:
        own = np.array(ids)
        first = own[join_texts(texts)]
        return pa.RecordBatch.from_arrays([pa.array(own[own != first], pa.int64()), pa.array(first[own != first], pa.int64())], ["a", "b"])

    block, ids, texts = None, [], []
    for batch in batches:
        for now, one, words in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), _lists(batch.column(2))):
            if now != block and ids:
                yield links()
                ids, texts = [], []
            block = now
            ids.append(one)
            texts.append(words)
    if ids:
        yield links()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of each document: columns of the id and ``class_id``, the class's smallest id.

    Equal texts are one class and go on as one text.  Texts that agree in a sketch
    form a group, and all texts of a group are compared with each other, in blocks
    of bounded size; a block gives one link for each text that it joins to another.
    Texts without words, NULL among them, resemble nothing.  Ids are integers and
    not NULL; a repeated id belongs to one class.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    key = F.struct(F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text")).withColumn("key", key)
    kept = scratch_path(spark, "sketches")
    sketches = F.arrow_udf(_sketch_batches, "array<bigint>")
    rows.select("id", "key", F.length("text").alias("chars"), sketches(word_hashes(F.col("text"))).alias("sketches")).write.parquet(kept)
    sketched = spark.read.parquet(kept)
    filled = sketched.filter(F.size("sketches") > 0)
    copies = filled.groupBy("key").agg(F.min("id").alias("first"), F.min("sketches").alias("sketches"), F.min("chars").alias("chars"), F.count("*").alias("n")).checkpoint()
    equal = filled.select("id", "key").join(copies.filter("n > 1").select("key", "first"), "key").select("id", "first")

    blocks = _blocks(copies).checkpoint()
    wanted = blocks.select("key", "id").distinct()
    texts = rows.join(wanted, ["key", "id"], "left_semi").dropDuplicates(["key"]).select("key", "text")
    placed = blocks.join(texts, "key").select("block", "id", "text").repartition("block").sortWithinPartitions("block")
    alike = placed.select("block", "id", word_hashes(F.col("text")).alias("words")).mapInArrow(_join_blocks, "a long, b long")
    classes = components(alike.union(equal))
    ids = sketched.select("id").join(classes, F.col("id") == F.col("node"), "left")
    return ids.select(F.col("id").alias(id_col), F.coalesce("component", "id").alias("class_id"))


def _blocks(copies: DataFrame) -> DataFrame:
    """The blocks in which texts are compared: rows of ``block``, ``key`` and ``id``.

    Close texts agree in many sketches; groups of the same texts are compared once.
    A group too large for one block is dealt into chunks, and each two chunks meet
    in a block.
    """
    member = copies.select("key", F.col("first").alias("id"), "chars", F.posexplode("sketches").alias("k", "value"))
    chunks = F.greatest(F.ceil(F.count("*") / CHUNK), F.ceil(F.sum("chars") / CHUNK_CHARS)).cast("int")
    groups = (
        member.groupBy("k", "value")
        .agg(F.count("*").alias("n"), chunks.alias("chunks"), F.expr("bit_xor(xxhash64(key))").alias("x"), F.expr("bit_xor(xxhash64(1, key))").alias("y"))
        .filter("n > 1")
        .groupBy("n", "chunks", "x", "y")
        .agg(F.min(F.struct("k", "value")).alias("one"))
        .select("one.*", "chunks")
    )
    dealt = member.join(groups, ["k", "value"]).withColumn("own", F.expr("pmod(xxhash64(key), chunks)"))
    others = F.expr("filter(sequence(0L, chunks - 1L), x -> x != own or chunks = 1)")
    meets = F.transform(others, lambda x: F.xxhash64("k", "value", F.least("own", x), F.greatest("own", x)))
    return dealt.select(F.explode(meets).alias("block"), "key", "id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each class, that with the smallest id; columns stay as they are.

    Where ids repeat or are NULL, rows go by a hash of id and text instead, so that
    no text is lost with another that shares its id; any one of a class then stays.
    """
    unsure = docs.groupBy(docs[id_col].alias("id")).count().filter("count > 1 OR id IS NULL")
    if unsure.isEmpty():
        classes = near_duplicates(docs, id_col, text_col)
        first = classes.filter(F.col(id_col) == F.col("class_id")).select(F.col(id_col).alias("_kept")).distinct()
        return docs.join(first, docs[id_col] == first["_kept"], "left_semi")
    hashed = docs.withColumn("_own", F.xxhash64(docs[id_col], docs[text_col]))
    first = near_duplicates(hashed, "_own", text_col).filter("_own = class_id").select(F.col("_own").alias("_kept")).distinct()
    return hashed.join(first, hashed["_own"] == first["_kept"], "left_semi").dropDuplicates(["_own"]).drop("_own")
