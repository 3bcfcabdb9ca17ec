"""Per-worker cache of token ids by word. Access cost depends on batch size, not cache size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwise.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

_SLOT_BITS = 23


class WordCache:
    """A cache of indexed entries, each holding a non-empty word and its token ids.

    Each hash slot points to the latest entry with that hash, and lookups compare the word's bytes.
    A collision therefore causes a word to be re-encoded, but never returns the wrong ids.
    """

    def __init__(self, id_type: np.dtype) -> None:
        self._words = _RaggedArray(np.dtype(np.uint8))
        self._ids = _RaggedArray(id_type)
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's entry index, or -1 for a cache miss."""
        entries = self._slots[_hash_words(words)]
        candidates = self._known().take(
            pa.array(entries, mask=entries >= self._words.count)
        )
        return np.where(
            np.asarray(pc.equal(candidates, words).fill_null(False)), entries, -1
        )

    def add(self, words: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Cache words with their token ids, delimited by ``offsets``; return the entry indices."""
        entries = self._words.count + np.arange(len(words))
        self._slots[_hash_words(words)] = entries
        self._words.extend(*from_binary_array(words))
        self._ids.extend(ids, offsets)
        return entries

    def ids_of(
        self, entries: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``entries[indices]`` and their offsets."""
        ids, offsets = self._ids.values, self._ids.offsets
        for selection in (entries, indices):
            starts = offsets[selection]
            lengths = offsets[selection + 1] - starts
            ids = ids[concat_ranges(starts, lengths)]
            offsets = lengths_to_offsets(lengths)
        return ids, offsets

    def shrink_to(self, limit: int) -> None:
        """Evict the newest entries until the cached words fit in ``limit`` bytes.

        Frequent words tend to be cached early, so they are retained.
        """
        while self._words.count and self._known().nbytes > limit:
            self._words.count = self._ids.count = self._words.count * 3 // 4

    def _known(self) -> pa.Array:
        words = self._words
        buffers = [None, pa.py_buffer(words.offsets), pa.py_buffer(words.values)]
        return pa.Array.from_buffers(pa.large_binary(), words.count, buffers)


class _RaggedArray:
    """``count`` lists stored contiguously, with spare capacity so appends rarely reallocate."""

    def __init__(self, kind: np.dtype) -> None:
        self.values = np.zeros(0, kind)
        self.offsets = np.zeros(1, np.int64)
        self.count = 0

    def extend(self, values: np.ndarray, offsets: np.ndarray) -> None:
        end = self.offsets[self.count]
        self.values = _write_with_resize(self.values, end, values)
        self.offsets = _write_with_resize(self.offsets, self.count, end + offsets)
        self.count += len(offsets) - 1


def _write_with_resize(
    target: np.ndarray, start: int, values: np.ndarray
) -> np.ndarray:
    end = start + len(values)
    if end > len(target):
        existing = target[:start]
        target = np.empty(end * 3 // 2, target.dtype)
        target[:start] = existing
    target[start:end] = values
    return target


def _hash_words(words: pa.Array) -> np.ndarray:
    """Map each word to a hash slot by summing the hashes of its 8-byte chunks."""
    data, offsets = from_binary_array(words)
    counts = (np.diff(offsets) + 7) // 8
    chunk_idx = concat_ranges(np.zeros_like(counts), counts)
    starts = np.repeat(offsets[:-1], counts) + 8 * chunk_idx
    excess_bytes = np.maximum(starts + 8 - np.repeat(offsets[1:], counts), 0).astype(
        np.uint64
    )
    chunks = (
        np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)[starts]
        << 8 * excess_bytes
    )
    sums = np.add.reduceat(
        mix64(chunks + chunk_idx.astype(np.uint64)), lengths_to_offsets(counts)[:-1]
    )
    return (mix64(sums) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
