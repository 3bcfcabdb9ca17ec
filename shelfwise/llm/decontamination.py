"""Find and remove training documents that overlap with a benchmark.

Each partition of the training text is split into shards, and a word-level suffix array is built per
shard. Every suffix of every benchmark item is binary-searched in every shard. Items are read from
shared storage in blocks, so the corpus is never shuffled and the benchmark can be any size.
"""

from __future__ import annotations

from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from shelfwise.llm.arrays import build_struct_lists, concat_ranges
from shelfwise.llm.benchmark import ItemBlock, StoredBenchmark, split_normalized_words
from shelfwise.llm.documents import select_id_and_text, text_column
from shelfwise.llm.suffix_array import SuffixArray
from shelfwise.llm.tasks import Columns, make_text_udf
from shelfwise.llm.text import BATCH_BYTES, TextBatch, Words

FINDINGS_SCHEMA = (
    "n_words long, n_hit long, item_ids array<string>,"
    "matches array<struct<start: long, length: long, item_id: string, item_start: long>>"
)
_ABSENT = -2


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Find exact word-sequence matches between documents and a benchmark (``item_id``, ``text``).

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A match
    must span at least ``window`` words, or all of a shorter item. The output per document is:

    * ``n_words`` and ``n_hit``: the total word count and the number of words covered by a match;
    * ``item_ids``: the distinct ids of matching items, as sorted strings (a null id is empty);
    * ``matches``: the maximal matches, with zero-based word offsets into the document and the
      item. Matches contained in another are omitted, and ties go to the lowest item id.

    Items and documents without words never match. Task memory is bounded by about forty times
    ``shard_bytes``, which does not affect the results.
    """
    findings = _build_findings_column(benchmark, window, shard_bytes).alias("found")
    return (
        select_id_and_text(docs).select("doc_id", findings).select("doc_id", "found.*")
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return the documents for which ``find_benchmark_matches`` finds no match, unchanged."""
    return docs.filter(
        _build_findings_column(benchmark, window, shard_bytes)["n_hit"] == 0
    )


def _build_findings_column(
    benchmark: DataFrame, window: int, shard_bytes: int
) -> Column:
    if window < 1:
        raise ValueError("a window needs at least one word")
    search_fn = partial(
        _search_shard, benchmark=StoredBenchmark(benchmark), window=window
    )
    return make_text_udf(
        benchmark.sparkSession, search_fn, FINDINGS_SCHEMA, shard_bytes
    )(text_column())


def _search_shard(batch: TextBatch, benchmark: StoredBenchmark, window: int) -> Columns:
    shard = _Shard(split_normalized_words(batch))
    for items in benchmark:
        shard.search(items, window)
    return shard.findings()


class _Shard:
    """Training documents encoded as one symbol sequence, with the matches found so far.

    Each document ends with a unique separator symbol, so matches cannot cross document boundaries.
    """

    def __init__(self, words: Words) -> None:
        self._words = words
        self._size = len(words.batch)
        self._owners = np.repeat(np.arange(self._size), words.counts + 1)
        word_ids, self._vocabulary = words.numbered()
        symbols = self._owners.copy()
        symbols[np.arange(len(words)) + words.owners] = word_ids + self._size
        self._suffixes = SuffixArray(symbols)

        self._items: dict[int, set[str]] = defaultdict(set)
        self._length = np.zeros(len(symbols), np.int64)
        self._item_id = np.empty(len(symbols), object)
        self._item_start = np.zeros(len(symbols), np.int64)

    def search(self, items: ItemBlock, window: int) -> None:
        """Search for each item suffix that starts with enough in-vocabulary words to match."""
        symbols = self._symbols_of(items)
        min_lengths = np.repeat(items.counts.clip(1, window), items.counts + 1)
        absent_indices = np.flatnonzero(symbols == _ABSENT)
        max_lengths = np.repeat(
            absent_indices, np.diff(absent_indices, prepend=-1)
        ) - np.arange(len(symbols))
        candidates = np.flatnonzero(max_lengths >= min_lengths)

        # Prefixes below the minimum match length are never reported, so look them up in one step.
        depths = np.minimum(min_lengths[candidates] - 1, self._suffixes.head_size)
        for depth in np.flatnonzero(np.bincount(depths)).tolist():
            self._follow(
                items, symbols, min_lengths, candidates[depths == depth], depth
            )

    def _follow(
        self,
        items: ItemBlock,
        symbols: np.ndarray,
        min_lengths: np.ndarray,
        candidates: np.ndarray,
        depth: int,
    ) -> None:
        """Match the first ``depth`` words of each suffix, then extend by one word per iteration."""
        low, high = self._suffixes.find(symbols, candidates, depth)
        is_active = high > low
        while is_active.any():
            candidates = candidates[is_active]
            low = low[is_active]
            high = high[is_active]
            prev_counts = high - low
            low, high = self._suffixes.narrow(
                low, high, depth, symbols[candidates + depth]
            )
            depth += 1
            has_match = high > low
            is_long_enough = depth >= min_lengths[candidates]

            is_min_match = has_match & (depth == min_lengths[candidates])
            self._note_items(
                low[is_min_match],
                high[is_min_match],
                items.locate(candidates[is_min_match])[0],
            )
            hits = np.flatnonzero(has_match & is_long_enough)
            hits = hits[np.unique(low[hits], return_index=True)[1]]
            self._note_matches(
                low[hits], high[hits], depth, *items.locate(candidates[hits])
            )

            # Prune suffixes that only occur inside matches of the preceding suffix, as redundant.
            is_subsumed = (np.diff(candidates, prepend=-2) == 1) & (
                np.roll(high - low, 1) == prev_counts
            )
            is_active = has_match & ~(is_subsumed & is_long_enough)

    def _symbols_of(self, items: ItemBlock) -> np.ndarray:
        item_word_ids = (
            pc.index_in(self._vocabulary, items.vocabulary).fill_null(-1).to_numpy()
        )
        shared_word_ids = np.flatnonzero(item_word_ids >= 0)
        symbol_lookup = np.full(len(items.vocabulary) + 1, _ABSENT)
        symbol_lookup[item_word_ids[shared_word_ids]] = shared_word_ids + self._size
        return symbol_lookup[items.numbers]

    def _note_matches(
        self,
        low: np.ndarray,
        high: np.ndarray,
        length: int,
        item_ids: np.ndarray,
        item_starts: np.ndarray,
    ) -> None:
        """Record matches of the given length at positions where they are the longest so far."""
        positions = self._suffixes.order[concat_ranges(low, high - low)]
        is_longer = self._length[positions] < length
        positions = positions[is_longer]
        match_indices = np.repeat(np.arange(len(low)), high - low)[is_longer]
        self._length[positions] = length
        self._item_id[positions] = item_ids[match_indices]
        self._item_start[positions] = item_starts[match_indices]

    def _note_items(
        self, low: np.ndarray, high: np.ndarray, item_ids: np.ndarray
    ) -> None:
        """Record matching item ids per document, processing phrases shared by items only once."""
        items_by_range = defaultdict(set)
        docs_by_item_set = defaultdict(set)
        for start, end, item_id in zip(low.tolist(), high.tolist(), item_ids):
            items_by_range[start, end].add(item_id)
        for (start, end), item_set in items_by_range.items():
            positions = self._suffixes.order[start:end]
            docs_by_item_set[frozenset(item_set)].update(
                self._owners[positions].tolist()
            )
        for item_set, doc_indices in docs_by_item_set.items():
            for doc_index in doc_indices:
                self._items[doc_index] |= item_set

    def findings(self) -> Columns:
        starts = np.flatnonzero(self._length)
        ends = starts + self._length[starts]
        prev_max_ends = np.maximum.accumulate(np.append(0, ends))[:-1]
        is_maximal = ends > prev_max_ends
        new_hit_counts = (ends - np.maximum(starts, prev_max_ends))[is_maximal]
        starts = starts[is_maximal]
        doc_indices = self._owners[starts]
        return {
            "n_words": self._words.counts,
            "n_hit": np.bincount(doc_indices, new_hit_counts, self._size).astype(
                np.int64
            ),
            "item_ids": [
                sorted(self._items.get(doc_index, ()))
                for doc_index in range(self._size)
            ],
            "matches": build_struct_lists(
                doc_indices,
                self._size,
                start=starts - doc_indices - self._words.offsets[doc_indices],
                length=self._length[starts],
                item_id=pa.array(self._item_id[starts], pa.string()),
                item_start=self._item_start[starts],
            ),
        }
