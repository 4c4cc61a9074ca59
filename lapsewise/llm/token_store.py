"""Token ids on disk: frequency-ranked, byte-aligned, with the lengths kept apart.

The commonest id becomes 0, the next 1, and so on, so that most ids fit one byte.
Ids take one to four bytes each; a separate control byte holds the lengths of four
ids, two bits each, and a 256-row table turns it back into lengths.  Files are
Parquet, one row for each document in ascending order of id, so that writing is
atomic, retried tasks leave no traces and any store that Spark knows will do.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lapsewise.llm.word_tables import ChunkTable, ragged_take, slices
from lapsewise.session import scratch_path

#: Closes each document.
END_ID = 0
#: Words encoded in one call of the tokenizer.
GROUP = 100

#: The lengths of the four ids that a control byte stands for.
LENGTHS = np.array([[(byte >> 2 * i & 3) + 1 for i in range(4)] for byte in range(256)], np.uint8)
_SHIFTS = np.array([0, 2, 4, 6], np.uint8)

#: White space that a byte-level tokenizer may keep together across a blank.
_WIDE = r"\s\x20(\s|$)|[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

def pack(values: np.ndarray, counts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """The control bytes and data bytes of several documents' unsigned 32-bit numbers.

    ``values`` holds all numbers, ``counts`` how many each document has.  A document
    starts a control byte of its own.
    """
    raw = values.astype("<u4")
    sizes = (raw > 0xFF).astype(np.uint8) + (raw > 0xFFFF) + (raw > 0xFFFFFF)
    groups, ends = -(-counts // 4), np.cumsum(counts)
    padded = np.zeros(4 * int(groups.sum()), np.uint8)
    padded[np.arange(len(raw)) + np.repeat(4 * (np.cumsum(groups) - groups) - (ends - counts), counts)] = sizes
    control = np.bitwise_or.reduce(padded.reshape(-1, 4) << _SHIFTS, axis=1).astype(np.uint8)
    data = raw.view(np.uint8).reshape(-1, 4)[np.arange(4) <= sizes[:, None]]
    data_ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])[ends] + ends
    return _binary(control, np.cumsum(groups)), _binary(data, data_ends)


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Bytes cut into values that end at the given places."""
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that ``pack`` wrote."""
    sizes = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    out = np.zeros((count, 4), np.uint8)
    out[np.arange(4) < sizes[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").ravel()


class Encoder:
    """Encodes texts with a byte-level tokenizer, each distinct chunk once.

    A few texts hold special strings or runs of white space around a blank, which
    the tokenizer sees as a whole; those it encodes as they are.
    """

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.table = ChunkTable(self._encode, joint=" ")
        vocab = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        # The vocabulary writes every byte as one letter.
        self.token_bytes[list(vocab.values())] = list(map(len, vocab))
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([_WIDE, *special])

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each text and all ids in order.

        Texts with one blank before them and none behind are encoded GROUP at a time,
        since the library spends more on a call than on a word.  No token reaches
        across such a blank, and the lengths of the tokens tell the texts apart again.
        """
        lengths = pc.binary_length(texts).to_numpy()
        blanks = lengths - pc.binary_length(pc.utf8_trim_whitespace(texts)).to_numpy()
        joined = (lengths > 1) & (blanks == 1) & pc.starts_with(texts, " ").to_numpy(zero_copy_only=False)
        words = texts.filter(pa.array(joined))
        groups = pa.array(np.append(np.arange(0, len(words), GROUP), len(words)), pa.int32())
        flat = self._ids(pc.binary_join(pa.ListArray.from_arrays(groups, words), pa.scalar("", words.type)).to_pylist())[1]
        sizes = np.diff(np.searchsorted(np.cumsum(self.token_bytes[flat]), np.cumsum(lengths[joined]), side="right"), prepend=0)
        rest_sizes, rest = self._ids(texts.filter(pa.array(~joined)).to_pylist())
        order = np.argsort(np.concatenate([np.flatnonzero(joined), np.flatnonzero(~joined)]))
        counts, flat = np.concatenate([sizes, rest_sizes]), np.concatenate([flat, rest])
        starts = np.cumsum(counts) - counts
        return counts[order], ragged_take(starts[order], counts[order], flat)

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for texts that the library gets as they are."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(map(len, ids), np.int64, len(ids)), np.fromiter(chain.from_iterable(ids), np.int32)

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each text, and all ids one after the other; NULL counts as empty."""
        whole = np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, self.whole), False).to_numpy(zero_copy_only=False))
        if not len(whole):
            return self.table.encode_texts(texts)
        apart = np.zeros(len(texts), bool)
        apart[whole] = True
        sizes, ids = self.table.encode_texts(pc.if_else(pa.array(apart), "", texts))
        own_sizes, own_ids = self._encode(texts.take(pa.array(whole)).cast(pa.large_string()))
        starts = np.cumsum(sizes) - sizes
        starts[whole] = len(ids) + np.cumsum(own_sizes) - own_sizes
        sizes[whole] = own_sizes
        return sizes, ragged_take(starts, sizes, np.concatenate([ids, own_ids]))


_TABLES: dict[int, Encoder] = {}


def _table(spec: str) -> Encoder:
    """The worker's encoder for a vocabulary, kept from task to task.

    Each core has a task of its own, so the library starts no threads unless the environment asks for them.
    """
    key = hash(spec)
    if key not in _TABLES:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _TABLES[key] = Encoder(spec)
    return _TABLES[key]


def tokenize(docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ids, the end id included, as little-endian numbers of 2 or 4 bytes (column ``ids``).

    ``spec`` is the vocabulary file's JSON text.  A NULL or empty text has the
    end id only.
    """
    width = id_width(spec)

    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = _table(spec)
        for batch in slices(batches):
            counts, values = table.encode_texts(batch)
            ends = np.cumsum(counts)
            whole = np.insert(values, ends, END_ID).astype(f"<u{width}")
            yield _binary(whole, (ends + np.arange(1, len(ends) + 1)) * width)

    return docs.select(docs[id_col].alias(id_col), ids(F.coalesce(docs[text_col], F.lit(""))).alias("ids"))


def id_width(spec: str) -> int:
    """Bytes that the largest id of a vocabulary needs, 2 or 4."""
    return 2 if Tokenizer.from_str(spec).get_vocab_size() <= 0xFFFF else 4


def frequency_order(tokenized: DataFrame, width: int) -> np.ndarray:
    """All ids that occur, the commonest first; ties go to the smaller id.

    Each task counts its own ids first.  The result has at most one entry for
    each id of the vocabulary.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for batch in batches:
            here = np.bincount(_numbers(batch.column(0), width))
            seen = np.pad(seen, (0, max(0, len(here) - len(seen))))
            seen[: len(here)] += here
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(seen[at], pa.int64())], ["id", "n"])

    counts = tokenized.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return np.array([r[0] for r in counts.orderBy(F.desc("n"), "id").select("id").collect()], np.int64)


def _numbers(column: pa.Array, width: int) -> np.ndarray:
    """All ids of a binary column, one row after the other."""
    first, last = column.offset, column.offset + len(column)
    offsets = np.frombuffer(column.buffers()[1], np.int32)
    start, end = (int(offsets[first]), int(offsets[last])) if len(column) else (0, 0)
    return np.frombuffer(column.buffers()[2], np.uint8)[start:end].view(f"<u{width}") if end > start else np.zeros(0, f"<u{width}")


def write_store(docs: DataFrame, path: str, spec: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenizes the documents and writes them under ``path``: ``tokens`` and the id table ``order``.

    The ids are kept once in the shared checkpoint folder between counting and
    ranking, so that every text is tokenized once.
    """
    spark = docs.sparkSession
    width = id_width(spec)
    kept = scratch_path(spark, "token-ids")
    tokenize(docs, spec, id_col, text_col).write.option("compression", "zstd").parquet(kept)
    tokenized = spark.read.parquet(kept)
    order = frequency_order(tokenized, width)
    rank = np.zeros(int(order.max(initial=0)) + 1, np.uint32)
    rank[order] = np.arange(len(order))

    @F.arrow_udf("struct<n_tokens: long, control: binary, data: binary>")
    def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slices(batches):
            counts = pc.binary_length(batch).to_numpy().astype(np.int64) // width
            yield pa.StructArray.from_arrays([pa.array(counts), *pack(rank[_numbers(batch, width)], counts)], ["n_tokens", "control", "data"])

    n, place = _ranges(tokenized, id_col)
    rows = tokenized.select(F.col(id_col), packed("ids").alias("_p")).select(id_col, "_p.*")
    rows.repartitionById(n, place).sortWithinPartitions(id_col, _mark()).write.parquet(f"{path}/tokens")
    spark.createDataFrame([(i, int(t)) for i, t in enumerate(order)], "rank int, id int").coalesce(1).write.parquet(f"{path}/order")


def _ranges(rows: DataFrame, id_col: str) -> tuple[int, Column]:
    """Ranges of ids for about equal numbers of documents: how many, and the number of a row's own.

    Spark would run the whole plan once more to find them; here it reads only the ids.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = rows.select(id_col).repartitionByRange(n, id_col).groupBy(F.spark_partition_id()).agg(F.min(id_col).alias("first"))
    firsts = [r["first"] for r in spread.filter("first IS NOT NULL").collect()]
    starts = F.array(*map(F.lit, firsts)).cast(f"array<{dict(rows.dtypes)[id_col]}>")
    return n, F.greatest(F.size(F.filter(starts, lambda first: first <= F.col(id_col))) - 1, F.lit(0))


def _mark() -> Column:
    """What documents of the same id are ordered by."""
    return F.crc32("data")


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a store with their ids: the id column, ``n_tokens``, ``ids`` (array<long>) and ``file``."""
    return _read(spark, path, "array<bigint>", lambda rows: pa.array(rows, pa.list_(pa.int64()))).withColumnRenamed("value", "ids").drop("_mark")


def _read(spark: SparkSession, path: str, kind: str, build) -> DataFrame:
    order = np.array([r[0] for r in spark.read.parquet(f"{path}/order").orderBy("rank").select("id").collect()], np.uint32)

    @F.arrow_udf(kind)
    def value(counts: pa.Array, control: pa.Array, data: pa.Array) -> pa.Array:
        return build([order[unpack(c, d, n)] for n, c, d in zip(counts.to_pylist(), control.to_pylist(), data.to_pylist())])

    rows = spark.read.parquet(f"{path}/tokens")
    return rows.select(rows.columns[0], "n_tokens", value("n_tokens", "control", "data").alias("value"), F.col("_metadata.file_path").alias("file"), _mark().alias("_mark"))


def store_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document of a store starts, from the files themselves.

    Returns the id, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` of the ids as little-endian unsigned 32-bit numbers.  Files
    follow each other by id, so a total for each file, one row each, is carried
    on; within a file the counts are summed up in order.
    """
    rows = _read(spark, path, "bigint", lambda rows: pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in rows], pa.int64()))
    id_col = rows.columns[0]
    plain = spark.read.parquet(f"{path}/tokens").select(id_col, "n_tokens", F.col("_metadata.file_path").alias("file"))
    totals = plain.groupBy("file").agg(F.sum("n_tokens").alias("_all"), F.max(id_col).alias("_last"))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals.select("file", F.coalesce(F.sum("_all").over(before(Window.orderBy(F.col("_last").asc_nulls_first()))), F.lit(0)).alias("_earlier"))
    inside = F.coalesce(F.sum("n_tokens").over(before(Window.partitionBy("file").orderBy(F.col(id_col).asc_nulls_first(), "_mark"))), F.lit(0))
    return (
        rows.withColumn("_inside", inside)
        .join(F.broadcast(earlier), "file")
        .select(id_col, (F.col("_earlier") + F.col("_inside")).alias("start"), "n_tokens", F.col("value").alias("ids_crc32"))
    )
