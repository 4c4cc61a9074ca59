"""Byte-pair encoding and decoding with an index from each pair to its places.

All distinct words of a partition are laid out in one array of symbols.  An index
maps every mergeable pair to the positions where it occurs.  The pair of lowest
rank is merged at all its positions at once; that makes new pairs with their
neighbours, whose positions join the index.  Rank after rank, each word goes
through the merges that it would go through alone.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.word_tables import ChunkTable, ragged_take, slices

_TABLES: dict[int, ChunkTable] = {}


def byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabularies of byte-level encoders.

    Printable bytes stand for themselves, the others for the letters from U+0100 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


class PairIndexEncoder:
    """Encodes many words at once by the merges of a vocabulary file (JSON text)."""

    def __init__(self, spec: str):
        model = json.loads(spec)["model"]
        vocab = model["vocab"]
        end = model.get("end_of_word_suffix") or ""
        self.base = max(vocab.values()) + 1
        letters = byte_letters()
        self.inner = np.array([vocab.get(c, -1) for c in letters], np.int64)
        self.last = np.array([vocab.get(c + end, -1) for c in letters], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.left = np.array([vocab[a] for a, _ in merges], np.int64)
        self.right = np.array([vocab[b] for _, b in merges], np.int64)
        self.made = np.array([vocab[a + b] for a, b in merges], np.int64)
        keys = self.left * self.base + self.right
        self.by_key = np.argsort(keys, kind="stable")
        self.keys = keys[self.by_key]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, -1 where the pair never merges."""
        key = left * self.base + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.by_key[at], -1)

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each word and all ids in order."""
        if not words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        text = np.frombuffer(b"".join(raw), np.uint8)
        ends = np.cumsum(sizes)
        ids = self.inner[text]
        ids[ends - 1] = self.last[text[ends - 1]]
        after = np.arange(1, len(ids) + 1)
        after[ends - 1] = -1
        before = np.arange(-1, len(ids) - 1)
        before[ends - sizes] = -1

        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(places: np.ndarray) -> None:
            """Puts the pairs that start at these places into the index."""
            rank = self.ranks(ids[places], ids[after[places]])
            places, rank = places[rank >= 0], rank[rank >= 0]
            if not len(rank):
                return
            order = np.argsort(rank, kind="stable")
            places, rank = places[order], rank[order]
            cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
            starts = [0, *cuts.tolist(), len(rank)]
            for a, b in zip(starts, starts[1:]):
                r = int(rank[a])
                if r not in index:
                    index[r] = []
                    heapq.heappush(active, r)
                index[r].append(places[a:b])

        add(np.flatnonzero(after >= 0))
        while active:
            r = heapq.heappop(active)
            found = index.pop(r)
            at = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
            left, right = self.left[r], self.right[r]
            at = at[(ids[at] == left) & (after[at] >= 0)]
            at = at[ids[after[at]] == right]
            if left == right and len(at) > 1:
                at = _every_other(np.unique(at), after)
            if not len(at):
                continue
            gone = after[at]
            ids[at] = self.made[r]
            ids[gone] = -1
            after[at] = after[gone]
            behind = after[at] >= 0
            before[after[at[behind]]] = at[behind]
            ahead = before[at]
            add(np.unique(np.concatenate([at[behind], ahead[ahead >= 0]])))
        alive = np.concatenate([[0], np.cumsum(ids >= 0)])
        return alive[ends] - alive[ends - sizes], ids[ids >= 0]


def _every_other(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of overlapping pairs of one symbol, those that merge when read from the left."""
    joined = np.concatenate([[False], after[at[:-1]] == at[1:]])
    run_start = np.maximum.accumulate(np.where(joined, 0, np.arange(len(at))))
    return at[(np.arange(len(at)) - run_start) % 2 == 0]


_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def lower_words(text: str) -> list[str]:
    """Composed, lower-case words, digits and runs of marks; white space is dropped.

    Letters are lowered one by one, so a capital sigma has one small form.
    """
    return _WORDS.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())


class ChunkEncoder:
    """Encodes chunks: special strings in them stand for themselves, the rest is split into words."""

    def __init__(self, spec: str):
        self.pairs = PairIndexEncoder(spec)
        self.special = {t["content"]: t["id"] for t in json.loads(spec)["added_tokens"]}
        self.parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

    def __call__(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each chunk and all ids in order."""
        words: dict[str, int] = {}
        listed, counts = [], np.zeros(len(chunks), np.int64)
        for i, chunk in enumerate(chunks.to_pylist()):
            own = self._words(chunk)
            counts[i] = len(own)
            listed += [w if isinstance(w, int) else words.setdefault(w, len(words)) for w in own]
        sizes, ids = self.pairs(list(words))
        # Special ids stand behind those of the words; in the list they are numbered downwards from -1.
        special = np.array(list(self.special.values()), np.int64)
        sizes, ids = np.concatenate([sizes, np.ones(len(special), np.int64)]), np.concatenate([ids, special[::-1]])
        at = np.array(listed, np.int64)
        total = np.concatenate([[0], np.cumsum(sizes[at])])
        ends = np.cumsum(counts)
        return total[ends] - total[ends - counts], ragged_take((np.cumsum(sizes) - sizes)[at], sizes[at], ids)

    def _words(self, chunk: str) -> list[str | int]:
        if not self.special or not self.parts.search(chunk):
            return lower_words(chunk)
        names = list(self.special)
        out: list[str | int] = []
        for i, part in enumerate(self.parts.split(chunk)):
            out += [-1 - names.index(part)] if i % 2 else lower_words(part)
        return out


def _table(spec: str) -> ChunkTable:
    """The worker's table for a vocabulary, kept from task to task."""
    key = hash(spec)
    if key not in _TABLES:
        _TABLES[key] = ChunkTable(ChunkEncoder(spec))
    return _TABLES[key]


def read_spec(path: str) -> str:
    """The vocabulary file's JSON text, read once where the job starts and sent with its tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _encoded(batches: Iterator[pa.Array], spec: str) -> Iterator[pa.Array]:
    """Lists of the token ids of each text, in batches of bounded size."""
    table = _table(spec)
    for batch in slices(batches):
        counts, values = table.encode_texts(batch)
        offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.int32()))


class TokenNames:
    """Turns lists of ids back into text: the tokens joined by blanks."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        names = {i: t for t, i in data["model"]["vocab"].items()} | {t["id"]: t["content"] for t in data["added_tokens"]}
        self.names = pa.array([names.get(i) for i in range(max(names) + 1)], pa.string())
        self.known = self.names.is_valid().to_numpy(zero_copy_only=False)

    def __call__(self, lists: pa.ListArray) -> pa.Array:
        """The text of each list; unknown ids are skipped and NULL stays NULL."""
        ids = pc.fill_null(lists.flatten(), -1).to_numpy(zero_copy_only=False)
        inside = (ids >= 0) & (ids < len(self.known))
        inside[inside] = self.known[ids[inside]]
        ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
        offsets = np.concatenate([[0], np.cumsum(inside)])[np.concatenate([[0], ends]).astype(np.int64)]
        texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), self.names.take(pa.array(ids[inside]))), " ")
        return pc.if_else(lists.is_valid(), texts, None)


def encode(text: Column, spec: str) -> Column:
    """The token ids of each text as array<int>; NULL and empty texts have none."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encoded(batches, spec)

    return ids(text)


def decode(ids: Column, spec: str) -> Column:
    """The tokens of each array of ids joined by blanks; unknown ids are skipped and NULL stays NULL."""

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(TokenNames(spec), batches)

    return texts(ids)


def encode_documents(docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id, token ids and the text that they decode to; one row for each input row.

    Both come from one function, so that a task needs only one Python worker.
    """

    @F.arrow_udf("struct<token_ids: array<int>, decoded: string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = TokenNames(spec)
        for ids in _encoded(batches, spec):
            yield pa.StructArray.from_arrays([ids, names(ids)], ["token_ids", "decoded"])

    return docs.select(docs[id_col].alias(id_col), both(F.coalesce(docs[text_col], F.lit(""))).alias("_t")).select(id_col, "_t.*")


def token_digest(encoded: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Token counts and hashes of the ids (joined by blanks) and of the decoded text."""
    return encoded.select(
        id_col,
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
