"""Benchmark items on shared storage, which tasks read as blocks of dictionary-encoded words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from shelfwise.llm.arrays import lengths_to_offsets
from shelfwise.llm.documents import text_column
from shelfwise.llm.tasks import open_file, create_shared_temp_dir, checkpoint_to_parquet
from shelfwise.llm.text import ALPHANUMERIC, TextBatch, Words, iter_text_slices
from shelfwise.runtime.filesystem import HadoopPath

MAX_HELD_BYTES = 128 * 1024 * 1024
_ITEMS_PER_READ = 16_384


def split_normalized_words(batch: TextBatch) -> Words:
    """Tokenize into runs of letters, digits and non-ASCII characters, lowercasing only A to Z."""
    return batch.lowered().words(ALPHANUMERIC)


class ItemBlock:
    """A block of items encoded as ``numbers``, a flat array of indices into ``vocabulary``.

    Each item starts at its entry in ``offsets`` and is followed by an out-of-vocabulary sentinel.
    """

    def __init__(self, ids: pa.Array, words: Words) -> None:
        word_ids, self.vocabulary = words.numbered()
        self.numbers = np.insert(
            word_ids, words.offsets[1:], len(self.vocabulary)
        ).astype(np.int32)
        self.offsets = lengths_to_offsets(words.counts + 1)
        self.counts = words.counts
        self._ids = ids
        self.nbytes = sum(array.nbytes for array in vars(self).values())

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position in the flat array to its item ID and word index within that item."""
        item_indices = np.searchsorted(self.offsets, positions, "right") - 1
        return (
            self._ids.take(item_indices).to_numpy(zero_copy_only=False),
            positions - self.offsets[item_indices],
        )


class StoredBenchmark:
    """Deduplicated ``item_id`` and ``text`` rows, iterable as blocks in ID order.

    Only the file paths are serialized with a task. The task caches the blocks for later passes if
    they fit in ``MAX_HELD_BYTES``, and otherwise rereads them one at a time.
    """

    def __init__(self, items: DataFrame) -> None:
        spark = items.sparkSession
        item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
        items_dir = f"{create_shared_temp_dir(spark, 'benchmark')}/items"
        checkpoint_to_parquet(
            items.select(item_id, text_column()).distinct().orderBy("item_id", "text"),
            items_dir,
        )
        file_names = HadoopPath(spark, items_dir).names()
        self._files = [
            f"{items_dir}/{name}" for name in file_names if name.startswith("part-")
        ]
        self._max_held_bytes = MAX_HELD_BYTES
        self._held: list[ItemBlock] | None = None

    def __iter__(self) -> Iterator[ItemBlock]:
        return self._read_and_hold() if self._held is None else iter(self._held)

    def _read_and_hold(self) -> Iterator[ItemBlock]:
        cached_blocks, total_bytes = [], 0
        for block in self._read():
            total_bytes += block.nbytes
            cached_blocks = (
                [*cached_blocks, block] if total_bytes <= self._max_held_bytes else None
            )
            yield block
        self._held = cached_blocks

    def _read(self) -> Iterator[ItemBlock]:
        for path in self._files:
            with open_file(path) as file:
                for batch in pq.ParquetFile(file).iter_batches(
                    _ITEMS_PER_READ, use_threads=False
                ):
                    for row_slice, texts in iter_text_slices(batch["text"]):
                        yield ItemBlock(
                            batch["item_id"][row_slice], split_normalized_words(texts)
                        )
