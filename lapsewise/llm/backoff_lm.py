"""Stupid-backoff language-model scores from count tables and joins.

A word pair that other documents know too scores by its count over its first
word's count.  A pair of one document alone says nothing about the language: it
backs off to the frequency of its second word, times ALPHA.

Counts are exact and cover all documents.  All occurrences of a pair meet in one
group of pairs, which travels as arrays: a pair of listed words is one number there, and
its words' counts are known to every task.  A pair with a rarer word goes where all
occurrences of that word are, so that they can be counted in place.  Pairs of two
very common words could fill a single group; there are few of them, so their counts
travel to the documents instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructType

from lapsewise.llm.texts import word_hashes
from lapsewise.session import checkpoint_root, scratch_path

ALPHA = 0.4
#: Words from this share on are listed with their counts, at most 10^6 of them.
LISTED = 1e-6
#: Words from this share on are very common; there are at most 1000 of them.
COMMON = 1e-3
#: Set in the hashes of rarer words, which makes them negative.
RARE = np.int64(-(2**63))
#: Set in the hash of a rarer word, but not where it is the first word of a pair.
SECOND = np.int64(1)
#: About as many words are handled at once, which bounds a task's memory, and four times as many pairs make a group.
BLOCK = 2**19
#: Stands before the first word of each text.
START = np.int64(0)


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts in a row, and each text's number of words."""
    return column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)


def _before(words: np.ndarray, sizes: np.ndarray, start: np.int64 = START) -> np.ndarray:
    """The word before each word, ``start`` for the first of a text."""
    before = np.concatenate([[start], words])[: len(words)]
    first = np.cumsum(sizes) - sizes
    before[first[sizes > 0]] = start
    return before


def _table(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(counts, pa.int64())], ["key", "n"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts the words of each batch, and under START its texts with words."""
    for batch in batches:
        words, sizes = _flat(batch.column(0))
        keys, counts = np.unique(words, return_counts=True)
        yield _table(np.append(keys, START), np.append(counts, (sizes > 0).sum()))


def _pair_counter(common: np.ndarray) -> Callable:
    """Counts pairs of common words; a pair is numbered by the two words' places in ``common``.

    ``texts`` is 1 for a pair of a single text, and more for any other.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = np.zeros((2, len(common) ** 2), np.int64)
        first = np.zeros(len(seen), np.int64)
        last = np.zeros(len(seen), np.int64)
        for batch in batches:
            words, sizes = _flat(batch.column(0))
            a, b = _find(common, _before(words, sizes)), _find(common, words)
            both = (a >= 0) & (b >= 0)
            pair, text = a[both] * len(common) + b[both], np.repeat(np.arange(len(sizes)), sizes)[both]
            found = np.bincount(pair, minlength=len(seen))
            # Of several values for one place the last one stays.
            last[pair] = text
            first[pair[::-1]] = text[::-1]
            seen += found
            texts += (found > 0) * (1 + (first != last))
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(seen[at]), pa.array(texts[at])], ["key", "n", "texts"])

    return count


def _find(known: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The place of each word in a sorted array, -1 if it is missing."""
    if not len(known):
        return np.full(len(words), -1)
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return np.where(known[at] == words, at, -1)


def _common_scorer(common: np.ndarray, pairs: np.ndarray) -> Callable:
    """The sum of the scores of each text's pairs of common words."""

    def total(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            words, sizes = _flat(batch)
            at = _find(common, words)
            before = _before(at, sizes, _find(common, np.array([START]))[0])
            both = (before >= 0) & (at >= 0)
            text = np.repeat(np.arange(len(sizes)), sizes)[both]
            yield pa.array(np.bincount(text, pairs[before[both], at[both]], len(sizes)).astype(np.float64))

    return total


def _pair_blocks(known: np.ndarray, often: np.ndarray, groups: int) -> Callable:
    """Deals the pairs of texts, but for those of two common words, out to groups.

    A row holds what a slice of the texts has in one group: their ``ids``, how many pairs
    each has (``sizes``) and the pairs' ``keys``.  The key of two listed words is
    made of their places in ``known``.  Any other is the hash of a rare word, and
    ``others`` has the pair's other word: its place, or its hash if it is rare
    too.  A pair of two rare words is in the groups of both.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            step = max(1, len(batch) * BLOCK // max(1, len(batch.column(1).flatten())))
            for at in range(0, len(batch), step):
                yield block(batch.slice(at, step), number)
                number += 1

    def block(batch: pa.RecordBatch, number: int) -> pa.RecordBatch:
        words, sizes = _flat(batch.column(1))
        place = _find(known, words)
        y = np.where(place >= 0, place, words | RARE | SECOND)
        x = _before(y, sizes, _find(known, np.array([START]))[0])
        text = np.repeat(np.arange(len(sizes)), sizes)
        listed, first, second = (x >= 0) & (y >= 0), x < 0, y < 0
        listed[listed] = ~(often[x[listed]] & often[y[listed]])
        key = np.concatenate([x[listed] * len(known) + y[listed], x[first] ^ SECOND, y[second]])
        other = np.concatenate([np.zeros(listed.sum(), np.int64), y[first], x[second]])
        text = np.concatenate([text[listed], text[first], text[second]])
        # Both kinds of keys of a rare word belong to one group.
        mixed = np.where(key < 0, key | SECOND, key).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        run = ((mixed >> np.uint64(32)) % np.uint64(groups)).astype(np.int64) * len(sizes) + text
        order = np.argsort(run, kind="stable")
        key, other, run = key[order], other[order], run[order]
        runs, starts = np.unique(run, return_index=True)
        group, firsts = np.unique(runs // max(1, len(sizes)), return_index=True)
        rare = key < 0
        ends = np.append(firsts, len(runs))
        keys_at = np.append(starts, len(key))[ends]
        others_at = np.concatenate([[0], np.cumsum(rare)])[keys_at]
        fields = {
            "ids": (ends, batch.column(0).take(pa.array(runs % max(1, len(sizes))))),
            "sizes": (ends, pa.array(np.diff(np.append(starts, len(key))).astype(np.int32))),
            "keys": (keys_at, pa.array(key)),
            "others": (others_at, pa.array(other[rare])),
        }
        lists = [pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values) for offsets, values in fields.values()]
        return pa.RecordBatch.from_arrays([pa.array(group.astype(np.int32)), pa.array(np.full(len(group), number)), *lists], ["group", "slice", *fields])

    return rows


def _group_scorer(counts: np.ndarray, total: int) -> Callable:
    """Adds up the scores of each text's pairs in one group; ``counts`` are those of the listed words.

    Each row gives one row, so that what goes back to the texts stays in arrays too.
    """
    logs, alone = np.log(np.maximum(counts, 1)), np.log(ALPHA / total)

    def scores(group: pa.Table) -> pa.Table:
        flat = {name: pc.list_flatten(group[name]).combine_chunks() for name in ("ids", "sizes", "keys", "others")}
        place = np.repeat(np.arange(len(flat["ids"]), dtype=np.int32), flat["sizes"].to_numpy())
        key = flat["keys"].to_numpy()
        other = np.zeros(len(key), np.int64)
        other[key < 0] = flat["others"].to_numpy()
        pair, mixed = key.copy(), key[key < 0].view(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        pair[key < 0] = ((mixed ^ other[key < 0].view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64) | RARE
        order = np.argsort(pair)
        pair, place = pair[order], place[order]
        text = flat["ids"].dictionary_encode().indices.to_numpy()[place]
        new = np.flatnonzero(np.concatenate([[True], pair[1:] != pair[:-1]]))
        n = np.diff(np.append(new, len(pair)))
        shared = np.minimum.reduceat(text, new) != np.maximum.reduceat(text, new)
        key, other = key[order[new]], other[order[new]]
        rare, second = key < 0, (key & SECOND) != 0
        # Each occurrence of a rare word is the second word of one pair.
        _, word = np.unique(key[rare] | SECOND, return_inverse=True)
        own = np.log(np.bincount(word, n[rare] * second[rare]))[word]
        x, y = np.zeros((2, len(key)))
        x[~rare], y[~rare] = logs[key[~rare] // len(logs)], logs[key[~rare] % len(logs)]
        # The log count of the other word, 0 if it is rare: then its own group adds what depends on it.
        beside = np.where(other[rare] >= 0, logs[np.maximum(other[rare], 0)], 0.0)
        x[rare], y[rare] = np.where(second[rare], beside, own), np.where(second[rare], own, beside)
        # The first word's group leaves to the second's what both would add.
        whole = ~rare | second | (other >= 0)
        value = np.where(shared, whole * np.log(n) - x, whole * (alone + y))
        sums = np.bincount(place, np.repeat(value, n), len(flat["ids"]))
        offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(group["ids"]).to_numpy())]).astype(np.int32)
        return pa.table({"slice": group["slice"], "ids": group["ids"], "scores": pa.ListArray.from_arrays(pa.array(offsets), pa.array(sums))})

    return scores


def _add_up(part: pa.Table) -> pa.Table:
    """The sum over all groups for each text of a slice."""
    ids = pc.list_flatten(part["ids"]).combine_chunks().dictionary_encode()
    scores = pc.list_flatten(part["scores"]).to_numpy()
    return pa.table({"id": ids.dictionary, "score": np.bincount(ids.indices.to_numpy(), scores, len(ids.dictionary))})


def score(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well the corpus predicts each document: id, ``n_words``, ``log_score`` and ``perplexity``.

    ``log_score`` is the sum of the natural logarithms of the word scores,
    ``perplexity`` the inverse of their geometric mean.  A text without words,
    NULL included, scores 0 and has no perplexity.  Ids must be unique: rows that
    share one are scored as one document, and rows without one are left out.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.filter(docs[id_col].isNotNull()).select(docs[id_col].alias("id"), word_hashes(docs[text_col]).alias("words"))
    words_at = scratch_path(spark, "word-counts")
    texts.select("words").mapInArrow(_count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).write.parquet(words_at)
    counts = spark.read.parquet(words_at)
    total = max(1, counts.filter(F.col("key") != int(START)).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])
    listed = counts.filter((F.col("n") >= LISTED * total) | (F.col("key") == int(START))).orderBy("key").toArrow()
    known, n = listed["key"].to_numpy(), listed["n"].to_numpy()
    often = n >= COMMON * total
    common = known[often]
    paired = texts.select("words").mapInArrow(_pair_counter(common), "key long, n long, texts long")
    paired = paired.groupBy("key").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts")).toArrow()
    at = paired["key"].to_numpy()
    pairs = np.zeros(len(common) ** 2)
    if len(at):
        first, second = n[often][at // len(common)], n[often][at % len(common)]
        pairs[at] = np.log(np.where(paired["texts"].to_numpy() > 1, paired["n"].to_numpy() / first, ALPHA * second / total))

    pairs = pairs.reshape(len(common), len(common))
    id_type = texts.schema["id"].dataType
    block = StructType().add("group", IntegerType()).add("slice", LongType()).add("ids", ArrayType(id_type)).add("sizes", ArrayType(IntegerType()))
    block = block.add("keys", ArrayType(LongType())).add("others", ArrayType(LongType()))
    scored = StructType().add("slice", LongType()).add("ids", ArrayType(id_type)).add("scores", ArrayType(DoubleType()))
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // (4 * BLOCK))
    met = texts.mapInArrow(_pair_blocks(known, often, groups), block).groupBy("group").applyInArrow(_group_scorer(n, total), scored)
    met = met.groupBy("slice").applyInArrow(_add_up, StructType().add("id", id_type).add("score", DoubleType()))
    own = texts.select("id", F.size("words").alias("n_words"), F.arrow_udf(_common_scorer(common, pairs), "double")("words").alias("score"))
    return (
        own.unionByName(met.withColumn("n_words", F.lit(0)))
        .groupBy("id")
        .agg(F.sum("n_words").alias("n_words"), F.sum("score").alias("log_score"))
        .select(F.col("id").alias(id_col), "n_words", "log_score", F.exp(-F.col("log_score") / F.nullif("n_words", F.lit(0))).alias("perplexity"))
    )
