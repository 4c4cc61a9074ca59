"""Encodes texts through a table of their distinct chunks, the pieces between blanks.

Subword tokenizers never join letters across a blank, so a chunk needs encoding
once.  Arrow splits the texts, numbers their distinct chunks and finds those seen
before; a table keeps their ids as flat arrays, and numpy gathers each text's ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of memory that a table may take before it drops chunks, and those of a chunk besides its text and ids.
TABLE_BYTES, CHUNK_BYTES = 96 << 20, 100
#: Bytes of text encoded at a time.
SLICE_BYTES = 8 << 20
#: Chunks gathered at a time.
PIECE = 1 << 17


def slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The same texts in runs of about SLICE_BYTES, so that memory doesn't grow with a batch."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(batch):
            done = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, done + SLICE_BYTES, side="right")))
            yield batch.slice(start, end - start)
            start = end


def ragged_take(starts: np.ndarray, sizes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The concatenation of ``values[start:start + size]`` for each pair, built piece by piece to spare memory."""
    out = np.empty(int(sizes.sum()), values.dtype)
    done = 0
    for i in range(0, len(sizes), PIECE):
        size = sizes[i : i + PIECE]
        ends = np.cumsum(size)
        at = np.repeat(starts[i : i + PIECE] - (ends - size), size)
        at += np.arange(len(at))
        out[done : done + len(at)] = values[at]
        done += len(at)
    return out


class ChunkTable:
    """Turns texts into token ids, encoding each distinct chunk once.

    ``encode`` gives the ids of new chunks as their sizes and one flat array.
    ``joint`` is put before every chunk but a text's first: the blank itself for
    tokenizers that keep it with the word behind it.  A table that outgrows
    TABLE_BYTES keeps only the chunks used most since it last did.
    """

    def __init__(self, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], joint: str = ""):
        self.encode, self.joint = encode, joint
        self.chunks = pa.array([], pa.large_string())
        self.sizes, self.starts, self.uses, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def held_bytes(self) -> int:
        """About how much memory the chunks take, with the index that Arrow builds to look them up."""
        return CHUNK_BYTES * len(self.chunks) + 2 * int(_lengths(self.chunks).sum()) + self.ids.nbytes

    def _shrink(self) -> None:
        """Keeps the most used chunks, up to a quarter of the bytes allowed."""
        order = np.argsort(-self.uses, kind="stable")
        cost = np.cumsum((CHUNK_BYTES + 2 * _lengths(self.chunks) + 4 * self.sizes)[order])
        keep = order[: np.searchsorted(cost, TABLE_BYTES // 4)]
        self.chunks = self.chunks.take(pa.array(keep))
        self.ids = ragged_take(self.starts[keep], self.sizes[keep], self.ids)
        self.sizes, self.uses = self.sizes[keep], np.zeros(len(keep), np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def _lookup(self, chunks: pa.Array) -> np.ndarray:
        """The number of each of these distinct chunks; new ones are encoded first."""
        at = pc.fill_null(pc.index_in(chunks, value_set=self.chunks), -1).to_numpy().astype(np.int64)
        new = np.flatnonzero(at < 0)
        if len(new):
            fresh = chunks.take(pa.array(new))
            sizes, ids = self.encode(fresh)
            at[new] = np.arange(len(self.sizes), len(self.sizes) + len(new))
            self.chunks = pa.concat_arrays([self.chunks, fresh])
            self.sizes, self.ids = np.concatenate([self.sizes, sizes]), np.concatenate([self.ids, ids.astype(np.int32)])
            self.starts = np.cumsum(self.sizes) - self.sizes
            self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int64)])
        return at

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each text, and all ids one after the other; NULL counts as empty."""
        if self.held_bytes() > TABLE_BYTES:
            self._shrink()
        if not len(texts):
            return np.zeros(0, np.int64), np.zeros(0, np.int32)
        parts = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), " ")
        ends = np.cumsum(pc.list_value_length(parts).to_numpy().astype(np.int64))
        starts = np.insert(ends[:-1], 0, 0)
        coded = parts.flatten().dictionary_encode()
        at, chunks = coded.indices.to_numpy(), coded.dictionary
        if self.joint:
            # A text's first chunk has an entry of its own; only the forms that occur are looked up.
            at = at.copy()
            at[starts] += len(chunks)
            occurs = np.bincount(at, minlength=2 * len(chunks)) > 0
            joint, nothing = pa.array([self.joint, ""], chunks.type)
            joined = pc.binary_join_element_wise(joint, chunks, nothing)
            chunks = pa.concat_arrays([joined, chunks]).filter(pa.array(occurs))
            at = (np.cumsum(occurs) - 1)[at]
        at = self._lookup(chunks)[at]
        self.uses += np.bincount(at, minlength=len(self.uses))
        sizes = self.sizes[at]
        total = np.concatenate([[0], np.cumsum(sizes)])
        return total[ends] - total[starts], ragged_take(self.starts[at], sizes, self.ids)


def _lengths(texts: pa.Array) -> np.ndarray:
    """The bytes of each text."""
    return pc.binary_length(texts).to_numpy()
