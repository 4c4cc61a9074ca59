"""Draws the documents of a corpus that look most like a target collection.

A text's features are its runs of one to three words, hashed into a fixed number
of buckets.  The log ratio of a bucket's share in the target and in the corpus is
its gain; an array of all gains scores a document by one lookup per feature.  Noise
from a hash of the id turns the highest scores into a weighted draw without
replacement.  The last key drawn is found by distributed quickselect, so only the
documents drawn are ever sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.operators.ranking import global_positions
from lapsewise.session import scratch_path

BUCKETS = 10_000
#: Bytes of a text that are split into words at a time.
PIECE = 1 << 18
#: Random keys that each pass of the selection compares all remaining rows with.
PIVOTS = 12

# Letters A-Z become small; digits, small letters and all bytes from 0x80 on stay; the rest parts words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def feature_buckets(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Per piece of a UTF-8 text, its number of words and the buckets of the features that end in it.

    A checksum goes on from where an earlier one stopped, so that of a pair needs
    only the second word, and that of a triple only the third.
    """
    text = text.translate(_FOLD)
    start, before = 0, []
    while start < len(text):
        cut = text.find(b" ", start + PIECE)
        end = cut if cut >= 0 else len(text)
        fresh = text[start:end].split()
        start = end
        words = before + fresh
        behind_blank = [b" " + w for w in words]
        one = list(map(zlib.crc32, words))
        two = list(map(zlib.crc32, behind_blank[1:], one))
        three = list(map(zlib.crc32, behind_blank[2:], two))
        found = one[len(before) :] + two[max(0, len(before) - 1) :] + three
        yield len(fresh), np.array(found, np.int64) % BUCKETS
        before = words[-2:]


def _texts(column: pa.Array) -> Iterator[bytes]:
    """The bytes of each text; NULL counts as empty."""
    return (x.as_py() or b"" for x in column.cast(pa.large_binary()))


def bucket_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket; tasks send one number per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in _texts(batch.column(0)):
                for _, buckets in feature_buckets(text):
                    seen += np.bincount(buckets, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(seen)], ["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in docs.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's smoothed share in the target and in the corpus, rounded down."""
    all_corpus, all_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratios = ((t + 1) * all_corpus / ((s + 1) * all_target) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, text_col: str = "text") -> Column:
    """A struct of each text's ``n_words``, ``n_features`` and ``weight``, the sum of its features' gains."""

    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def weighed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = np.zeros((len(batch), 3), np.int64)
            for row, text in zip(out, _texts(batch)):
                for n_words, buckets in feature_buckets(text):
                    row += (n_words, len(buckets), gains[buckets].sum())
            yield pa.StructArray.from_arrays([pa.array(c) for c in out.T.copy()], ["n_words", "n_features", "weight"])

    return weighed(F.coalesce(docs[text_col], F.lit("")))


def noise(id_col: str, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number that depends on the id and the seed alone, rounded down."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((h + F.lit(0.5)) / F.lit(4294967296.0))))


def select_key(rows: DataFrame, keys: list[str], k: int) -> tuple | None:
    """The ``k``-th smallest of the rows' distinct composite keys, counted from 1; None if ``k`` is 0.

    Every pass takes random rows as pivots and counts the rows below and at each;
    the counts say between which two pivots the key lies.  Only pivots and counts
    reach the driver.  NULL sorts first.
    """
    key = F.struct(*keys)
    types = dict(rows.dtypes)
    literal = lambda pivot: F.struct(*[F.lit(v).cast(types[c]).alias(c) for c, v in zip(keys, pivot)])
    within, turn = rows.select(*keys), 0
    while k > 0:
        turn += 1
        picked = within.orderBy(F.xxhash64(F.lit(turn), *keys)).limit(PIVOTS).orderBy(*keys).collect()
        pivots = [tuple(r) for r in picked]
        counts = within.agg(*[f(c) for p in pivots for c in [literal(p)] for f in (lambda c: F.count_if(key < c), lambda c: F.count_if(key == c))]).first()
        low = high = None
        passed = 0
        for pivot, below, at in zip(pivots, counts[::2], counts[1::2]):
            if below < k <= below + at:
                return pivot
            if below >= k:
                high = pivot
                break
            low, passed = pivot, below + at
        k -= passed
        if low is not None:
            within = within.filter(key > literal(low))
        if high is not None:
            within = within.filter(key < literal(high))
    return None


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    min_words: int = 20,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Ranks the ``percent`` of the documents drawn for their likeness to the texts of ``target``.

    Returns a row for every document: its id, ``n_features``, ``weight``, ``score``
    (weight plus noise) and ``rank``, which is NULL for documents not drawn.  Those
    with fewer than ``min_words`` words are never drawn.  Equal scores go to the
    smaller id, a NULL id first; rows that repeat an id count as documents of their
    own.  NULL texts count as empty, and an empty target leaves all gains to the
    corpus counts.
    """
    spark = docs.sparkSession
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))
    path = scratch_path(spark, "weighed")
    weighed = docs.select(docs[id_col].alias(id_col), weigh(docs, gains, text_col).alias("_w")).select(id_col, "_w.*")
    scored = weighed.withColumn("score", F.col("weight") + noise(id_col, seed))
    # A number for each row tells repeated ids apart; it is kept with the row, so all passes see the same.
    scored.withColumn("_lowest", -F.col("score")).withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    scored = spark.read.parquet(path)
    keys = ["_lowest", id_col, "_row"]
    eligible = scored.filter(F.col("n_words") >= min_words)
    last = select_key(eligible, keys, percent * eligible.count() // 100)
    out = [id_col, "n_features", "weight", "score"]
    no_rank = F.lit(None).cast("long").alias("rank")
    if last is None:
        return scored.select(*out, no_rank)
    types = dict(scored.dtypes)
    drawn = (F.col("n_words") >= min_words) & (F.struct(*keys) <= F.struct(*[F.lit(v).cast(types[c]).alias(c) for c, v in zip(keys, last)]))
    ranked = global_positions(scored.filter(drawn), [F.col(c) for c in keys])
    return ranked.select(*out, F.col("_position").alias("rank")).union(scored.filter(~drawn).select(*out, no_rank))
