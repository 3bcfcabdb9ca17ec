"""Batches of a few megabytes of text in one UTF-8 buffer, for vectorized word operations."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwise.llm.arrays import to_binary_array, lengths_to_offsets

BATCH_BYTES = 4 * 1024 * 1024
WHITE_SPACE = b" \t\n\x0b\x0c\r"

# Lookup tables that flag word bytes, one for each definition of a word.
NON_SPACE = bytes(byte not in WHITE_SPACE for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))


class TextBatch:
    """Concatenated texts, each surrounded by newlines so that no word spans two texts."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.texts = texts
        self.raw = b"\n".join([b"", *texts, b""])
        self.data = np.frombuffer(self.raw, np.uint8)
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = lengths_to_offsets(self.lengths + 1)[:-1] + 1

    @classmethod
    def of(cls, texts: Iterable[str | None]) -> TextBatch:
        return cls([(text or "").encode() for text in texts])

    @classmethod
    def from_arrow(cls, texts: pa.Array) -> TextBatch:
        return cls([text or b"" for text in texts.cast(pa.large_binary()).to_pylist()])

    def __len__(self) -> int:
        return len(self.texts)

    def lowered(self) -> TextBatch:
        """Return a copy with ASCII letters lowercased, preserving byte offsets."""
        return TextBatch([text.lower() for text in self.texts])

    def words(self, alphabet: bytes) -> Words:
        """Split into maximal runs of the bytes flagged in the ``alphabet`` lookup table."""
        return self._runs(np.frombuffer(self.raw.translate(alphabet), bool))

    def prose_words(self) -> Words:
        """Split into alphanumeric runs, also breaking on Unicode quotes, dashes and spaces."""
        word_mask = np.frombuffer(self.raw.translate(ALPHANUMERIC), bool).copy()
        latin1 = np.flatnonzero(self.data[:-1] == 0xC2)
        punct = np.flatnonzero(self.data[:-2] == 0xE2)
        punct = punct[self.data[punct + 1] == 0x80]
        word_mask[np.concatenate([latin1, latin1 + 1, punct, punct + 1, punct + 2])] = (
            False
        )
        return self._runs(word_mask)

    def _runs(self, word_mask: np.ndarray) -> Words:
        return Words(self, np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each buffer position."""
        return np.searchsorted(self.starts, positions, "right") - 1

    def character_offsets(self, positions: np.ndarray) -> np.ndarray:
        """Convert buffer positions to code point offsets within their texts."""
        starts = self.starts[self.owners(positions)]
        count_continuations = self._trailing_bytes.searchsorted
        return (
            positions
            - starts
            - (count_continuations(positions) - count_continuations(starts))
        )

    @cached_property
    def _trailing_bytes(self) -> np.ndarray:
        return np.flatnonzero(self.data & 0xC0 == 0x80)


@dataclass(frozen=True)
class Words:
    """The words of a batch, in order. ``edges`` holds their interleaved start and end offsets."""

    batch: TextBatch
    edges: np.ndarray

    def __len__(self) -> int:
        return len(self.edges) // 2

    @property
    def starts(self) -> np.ndarray:
        return self.edges[0::2]

    @property
    def ends(self) -> np.ndarray:
        return self.edges[1::2]

    @cached_property
    def offsets(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.append(np.searchsorted(self.starts, self.batch.starts), len(self))

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.batch)), self.counts)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and the dictionary."""
        if not len(self):
            return np.zeros(0, np.int64), pa.array([], pa.large_binary())
        words_and_gaps = to_binary_array(self.batch.data, self.edges)
        encoded = pc.dictionary_encode(
            words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))
        )
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

    def gram_starts(self, size: int) -> np.ndarray:
        """Return the start index of each n-gram of ``size`` words that lies within one text."""
        count = max(len(self) - size + 1, 0)
        return np.flatnonzero(self.owners[:count] == self.owners[size - 1 :])


def iter_text_slices(
    texts: pa.Array, limit: int = BATCH_BYTES
) -> Iterator[tuple[slice, TextBatch]]:
    """Split a column into batches of at most ``limit`` bytes; a longer text gets its own batch."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    start = 0
    while start < len(texts):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + limit, "right") - 1
        )
        yield slice(start, end), TextBatch.from_arrow(texts[start:end])
        start = end
