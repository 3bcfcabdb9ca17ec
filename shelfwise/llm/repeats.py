"""Exact substring deduplication: remove every long passage that occurs more than once in a corpus.

The suffix index identifies candidate suffixes that share a prefix. Only the text around those
candidates is fetched and compared, byte for byte, to confirm which windows are duplicates.

A passage can appear in a third of all documents, so grouping directly by window would cause severe
skew. Instead, contexts are sorted by the text after their anchor and compared in bounded chunks.
This resolves every window unless it could have a duplicate in an adjacent chunk. Unresolved (open)
windows are sorted by the text before the anchor and compared again, and the few that remain are
exploded and counted by content.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from shelfwise.llm.anchors import SamplingConfig
from shelfwise.llm.arrays import (
    binary_to_matrix,
    build_struct_lists,
    is_in_duplicate_run,
    matrix_to_binary,
    is_run_start,
    as_sortable_rows,
)
from shelfwise.llm.documents import row_key, text_column, row_struct
from shelfwise.llm.suffix_index import SuffixIndex
from shelfwise.llm.tasks import (
    Columns,
    rebatch,
    map_batches,
    create_shared_temp_dir,
    checkpoint_to_parquet,
    iter_text_batches,
)
from shelfwise.operators.joins import union_all

# ``lead`` is the suffix's prefix followed by the text on one side of it, and ``rest`` is the text
# on the other side; both sides are ordered outwards from the prefix. Bit n of ``open`` is set if
# the window that includes n bytes of ``rest`` is unresolved.
_KEY_SCHEMA = "key struct<doc_id: long, checksum: long>"
_LOCATION_SCHEMA = f"{_KEY_SCHEMA}, position int"
CONTEXTS_SCHEMA = (
    f"{_LOCATION_SCHEMA}, lead binary, rest binary, open binary, start int, end int"
)
_ANCHOR_COLUMNS = ("position", "behind", "windows", "repeats")
CHUNK_ROWS = 50_000


def index_corpus(
    docs: DataFrame, sampling: SamplingConfig = SamplingConfig(), batches: int = 3
) -> SuffixIndex:
    """Build a new suffix index in ``batches``, so that only one batch is shuffled at a time."""
    spark = docs.sparkSession
    index = SuffixIndex(spark, create_shared_temp_dir(spark, "suffixes"), sampling)
    batch_id_col = pmod(xxhash64("doc_id"), lit(batches))
    for batch_id in range(batches):
        index.add(str(batch_id), docs.filter(batch_id_col == batch_id))
    return index


def find_repeated_passages(
    docs: DataFrame, index: SuffixIndex | None = None
) -> DataFrame:
    """Find the UTF-8 byte spans in each document that are covered by repeated windows.

    Returns ``doc_id``, ``n_bytes``, the maximal repeated ``spans`` as byte offsets ``start`` and
    ``end``, and ``kept``, the bytes outside those spans. All occurrences are reported, including
    the first and any that overlap within a document. Duplicate rows count as repeats of each
    other. Windows never cross document boundaries, so null or short texts have no spans.

    ``index`` must contain exactly these documents. If omitted, a default index is built.
    """
    docs_with_spans = _with_spans(docs.select("doc_id", text_column()), index)
    return docs_with_spans.select(
        "key.doc_id",
        coalesce(octet_length("row.text"), lit(0)).cast("long").alias("n_bytes"),
        "spans",
        _remove_spans(whole_characters=False).alias("kept"),
    )


def remove_repeated_passages(
    docs: DataFrame, index: SuffixIndex | None = None
) -> DataFrame:
    """Remove the spans reported by ``find_repeated_passages`` from each document's ``text``.

    A character is removed if any of its bytes is in a span, and a document is dropped if all its
    text is removed. Documents without spans are unchanged, including null and empty ones.
    """
    has_spans = F.size("spans") > 0
    cleaned_text = _remove_spans(whole_characters=True).cast("string")
    return (
        _with_spans(docs, index)
        .withColumn("kept", cleaned_text)
        .filter(~has_spans | (col("kept") != ""))
        .withColumn("kept", when(has_spans, col("kept")).otherwise(col("row.text")))
        .select(col("row").withField("text", col("kept")).alias("row"))
        .select("row.*")
    )


def _with_spans(docs: DataFrame, index: SuffixIndex | None) -> DataFrame:
    windows = _find_repeated_windows(docs, index or index_corpus(docs))
    spans = _collect_per_document(
        windows.select("key.*", "start", "end"), "spans", _merge_intervals
    )
    return (
        docs.select(row_key().alias("key"), row_struct())
        .join(spans, "key", "left")
        .withColumn("spans", coalesce("spans", array()))
    )


def _find_repeated_windows(docs: DataFrame, index: SuffixIndex) -> DataFrame:
    """Return intervals (``key``, ``start``, ``end``) that together cover all repeated windows."""
    sampling = index.sampling
    matched = index.matched_suffixes().select("doc_id", "checksum", *_ANCHOR_COLUMNS)
    anchors = _collect_per_document(matched, "anchors", _deduplicate_records)
    candidate_docs = docs.select(row_key().alias("key"), text_column()).join(
        anchors, "key"
    )
    unresolved = map_batches(
        candidate_docs, partial(_extract_contexts, sampling=sampling), CONTEXTS_SCHEMA
    )

    interval_dfs = []
    for is_mirrored in (False, True):
        sorted_contexts = unresolved.repartitionByRange(
            "lead", "key"
        ).sortWithinPartitions("lead")
        compare_fn = partial(
            _compare, sampling=sampling, is_mirrored=is_mirrored, size=CHUNK_ROWS
        )
        compared = checkpoint_to_parquet(
            map_batches(sorted_contexts, compare_fn, CONTEXTS_SCHEMA)
        )
        interval_dfs.append(compared.filter(isnotnull("start")))
        unresolved = compared.filter(isnotnull("open"))

    # Each chunk emits a given window at most once, which bounds the rows per ``content`` partition.
    explode_fn = partial(_explode_windows, sampling=sampling)
    interval_dfs.append(
        map_batches(
            unresolved,
            explode_fn,
            f"{_LOCATION_SCHEMA}, content binary, start int, end int",
        )
        .withColumn("occurrences", count("*").over(Window.partitionBy("content")))
        .filter(col("occurrences") > 1)
    )
    return union_all(df.select("key", "start", "end") for df in interval_dfs)


def _collect_per_document(
    records: DataFrame, name: str, condense: Callable
) -> DataFrame:
    """Collect records into an array of structs per document key, and checkpoint the result.

    ``records`` has ``doc_id`` and ``checksum`` followed by integer fields. ``condense`` takes and
    returns the records' document indices and field arrays, in ascending order.
    """
    fields = ", ".join(f"{field}: int" for field in records.columns[2:])
    sorted_records = records.repartition("doc_id", "checksum").sortWithinPartitions(
        *records.columns
    )
    collect_fn = partial(
        _collect_partition, name=name, condense=condense, size=CHUNK_ROWS
    )
    return checkpoint_to_parquet(
        map_batches(
            sorted_records, collect_fn, f"{_KEY_SCHEMA}, {name} array<struct<{fields}>>"
        )
    )


def _collect_partition(
    batches: Iterator[pa.RecordBatch], name: str, condense: Callable, size: int
) -> Iterator[Columns]:
    def is_key_start(rows: pa.RecordBatch) -> np.ndarray:
        key_parts = (
            rows["doc_id"].is_null(),
            rows["doc_id"].fill_null(0),
            rows["checksum"],
        )
        return np.any([is_run_start(np.asarray(part)) for part in key_parts], axis=0)

    def aggregate_by_key(rows: pa.RecordBatch) -> Columns:
        is_first = is_key_start(rows)
        keys = rows.select(["doc_id", "checksum"]).filter(is_first).to_struct_array()
        doc_indices, *values = condense(
            np.cumsum(is_first) - 1, *map(np.asarray, rows.columns[2:])
        )
        fields = dict(zip(rows.schema.names[2:], values))
        return {"key": keys, name: build_struct_lists(doc_indices, len(keys), **fields)}

    pending = []
    for rows in rebatch(batches, size):
        # Buffer the last document, since its records may continue in the next chunk.
        if last_key_start := np.flatnonzero(is_key_start(rows))[-1]:
            yield aggregate_by_key(pa.concat_batches([*pending, rows[:last_key_start]]))
            pending = []
        pending.append(rows[last_key_start:])
    if pending:
        yield aggregate_by_key(pa.concat_batches(pending))


def _deduplicate_records(*columns: np.ndarray) -> tuple[np.ndarray, ...]:
    is_first = np.any([is_run_start(column) for column in columns], axis=0)
    return tuple(column[is_first] for column in columns)


def _merge_intervals(
    owners: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent intervals that have the same document index in ``owners``."""
    doc_offset = owners << 32
    max_end = np.maximum.accumulate(doc_offset + end)
    is_first = np.append(True, (doc_offset + start)[1:] > max_end[:-1])
    return (
        owners[is_first],
        start[is_first],
        (max_end - doc_offset)[np.roll(is_first, -1)],
    )


def _extract_contexts(
    batches: Iterator[pa.RecordBatch], sampling: SamplingConfig
) -> Iterator[Columns]:
    """Extract the text covered by each anchor's windows, zero-padded to a fixed width."""
    length, reach = sampling.length, sampling.reach
    for rows, batch in iter_text_batches(batches):
        doc_indices = np.repeat(
            np.arange(len(rows)), rows["anchors"].value_lengths().to_numpy()
        )
        position, behind, windows, repeats = map(
            np.asarray, rows["anchors"].flatten().flatten()
        )
        contexts = sliding_window_view(
            np.pad(batch.data, (reach, length)), reach + length
        )
        contexts = contexts[batch.starts[doc_indices] + position]
        max_lookback = behind[:, None]
        min_lookback = (behind - windows + 1)[:, None]
        lookbacks = np.arange(reach + 1)
        start = position - behind
        yield {
            "key": rows["key"].take(doc_indices),
            "position": position,
            "lead": matrix_to_binary(
                contexts[:, reach:] * (np.arange(length) < length - min_lookback)
            ),
            "rest": matrix_to_binary(
                contexts[:, reach - 1 :: -1] * (np.arange(reach) < max_lookback)
            ),
            "open": matrix_to_binary(
                np.packbits(
                    (lookbacks >= min_lookback) & (lookbacks <= max_lookback), axis=1
                )
            ),
            "start": pa.array(start, mask=repeats == 1),
            "end": pa.array(start + repeats * windows + length - 1, mask=repeats == 1),
        }


def _compare(
    batches: Iterator[pa.RecordBatch],
    sampling: SamplingConfig,
    is_mirrored: bool,
    size: int,
) -> Iterator[Columns]:
    """Emit each context's repeated interval, and its unresolved windows with the sides swapped."""
    length = sampling.length
    reach = sampling.reach
    depth = sampling.depth
    for rows in rebatch(batches, size):
        codes, first_indices = _factorize_contexts(rows)
        lead, rest, is_open = _unpack_contexts(rows.take(first_indices), sampling)
        is_repeated, is_open = _resolve_distinct_contexts(
            lead, rest, is_open, np.bincount(codes) > 1, depth
        )

        # All windows of an anchor overlap, so the repeated ones form a single interval.
        repeated_by_start = is_repeated if is_mirrored else is_repeated[:, ::-1]
        context_start = rows["position"].to_numpy() - reach
        has_no_repeats = ~repeated_by_start.any(axis=1)[codes]
        start = context_start + repeated_by_start.argmax(axis=1)[codes]
        end = (
            context_start
            + reach
            - repeated_by_start[:, ::-1].argmax(axis=1)[codes]
            + length
        )
        is_unresolved = is_open.any(axis=1)
        unresolved_indices = np.full(len(rows), -1)
        unresolved_indices[first_indices[is_unresolved]] = np.arange(
            is_unresolved.sum()
        )
        take_indices = pa.array(unresolved_indices, mask=unresolved_indices < 0)
        yield {
            "key": rows["key"],
            "position": rows["position"],
            "lead": matrix_to_binary(
                np.hstack([lead[is_unresolved, :depth], rest[is_unresolved]])
            ).take(take_indices),
            "rest": matrix_to_binary(lead[is_unresolved, depth:]).take(take_indices),
            "open": matrix_to_binary(
                np.packbits(is_open[is_unresolved, ::-1], axis=1)
            ).take(take_indices),
            "start": pc.min_element_wise(
                rows["start"], pa.array(start, mask=has_no_repeats)
            ),
            "end": pc.max_element_wise(rows["end"], pa.array(end, mask=has_no_repeats)),
        }


def _factorize_contexts(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the contexts, returning each row's code and each code's first row index."""
    parts = [rows[name].cast(pa.binary()) for name in ("lead", "rest", "open")]
    codes = pc.dictionary_encode(
        pc.binary_join_element_wise(*parts, b"")
    ).indices.to_numpy()
    return codes, np.unique(codes, return_index=True)[1]


def _resolve_distinct_contexts(
    lead: np.ndarray,
    rest: np.ndarray,
    is_open: np.ndarray,
    is_duplicated: np.ndarray,
    depth: int,
) -> tuple[np.ndarray, ...]:
    """Run ``_settle`` on distinct contexts, marking duplicated contexts' open windows as repeated.

    A prefix with only duplicated contexts is skipped, unless it may continue in another chunk.
    """
    prefix_ids = np.cumsum(is_run_start(as_sortable_rows(lead[:, :depth])))
    needs_check = np.isin(
        prefix_ids, np.append(prefix_ids[~is_duplicated], prefix_ids[[0, -1]])
    )
    is_repeated = is_open & is_duplicated[:, None]
    is_unresolved = np.zeros_like(is_open)
    has_match, is_unresolved[needs_check] = _settle(
        lead[needs_check], rest[needs_check], is_open[needs_check]
    )
    is_repeated[needs_check] |= has_match
    return is_repeated, is_unresolved


def _settle(
    lead: np.ndarray, rest: np.ndarray, is_open: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return masks of the open windows that repeat in this chunk and those still unresolved.

    A duplicate in another chunk must share its ``lead`` prefix with this chunk's first or last row.
    """
    by_lead = _SortedRows(lead)
    by_rest = _SortedRows(rest)
    is_repeated = np.zeros_like(is_open)
    is_unresolved = np.zeros_like(is_open)
    for rest_length, open_mask in enumerate(np.ascontiguousarray(is_open.T)):
        row_indices = np.flatnonzero(open_mask)
        lead_group, last_group = by_lead.groups(
            row_indices, lead.shape[1] - rest_length
        )
        window_keys = (
            lead_group * len(lead) + by_rest.groups(row_indices, rest_length)[0]
        )
        order = np.argsort(window_keys)
        is_first = is_run_start(window_keys[order])
        is_at_boundary = (lead_group[order] == 0) | (lead_group[order] == last_group)
        is_repeated[row_indices[order[is_in_duplicate_run(is_first)]], rest_length] = (
            True
        )
        is_unresolved[row_indices[order[is_first & is_at_boundary]], rest_length] = True
    return is_repeated, is_unresolved


class _SortedRows:
    """Sort ranks and longest common prefix (LCP) array for a matrix of byte strings."""

    def __init__(self, matrix: np.ndarray) -> None:
        order = np.argsort(as_sortable_rows(matrix), kind="stable")
        sorted_rows = matrix[order]
        differs = sorted_rows[1:] != sorted_rows[:-1]
        self._common = np.where(
            differs.any(axis=1), differs.argmax(axis=1), matrix.shape[1]
        )
        self._rank = np.argsort(order)

    def groups(self, row_indices: np.ndarray, length: int) -> tuple[np.ndarray, int]:
        """Group by ``length``-byte prefix; return the rows' group IDs and the overall max ID."""
        group_ids = np.append(0, np.cumsum(self._common < length))
        return group_ids[self._rank[row_indices]], group_ids[-1]


def _explode_windows(
    batches: Iterator[pa.RecordBatch], sampling: SamplingConfig
) -> Iterator[Columns]:
    for rows in rebatch(batches, 1000):
        lead, rest, is_open = _unpack_contexts(rows, sampling)
        row_indices, lookbacks = np.nonzero(is_open)
        windows = sliding_window_view(
            np.hstack([rest[:, ::-1], lead]), sampling.length, axis=1
        )
        position = rows["position"].to_numpy()[row_indices]
        yield {
            "key": rows["key"].take(row_indices),
            "position": position,
            "content": matrix_to_binary(
                windows[row_indices, sampling.reach - lookbacks]
            ),
            "start": position - lookbacks,
            "end": position - lookbacks + sampling.length,
        }


def _unpack_contexts(
    rows: pa.RecordBatch, sampling: SamplingConfig
) -> tuple[np.ndarray, ...]:
    bits = binary_to_matrix(rows["open"], sampling.reach // 8 + 1)
    return (
        binary_to_matrix(rows["lead"], sampling.length),
        binary_to_matrix(rows["rest"], sampling.reach),
        np.unpackbits(bits, axis=1, count=sampling.reach + 1).view(bool),
    )


def _remove_spans(whole_characters: bool) -> Column:
    def strip_spans(text: bytes, spans: list[dict]) -> bytes:
        boundaries = [
            0,
            *(offset for span in spans for offset in span.values()),
            len(text),
        ]
        segments = [
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        if whole_characters and spans:
            segments = [
                segment.decode(errors="ignore").encode() for segment in segments
            ]
        return b"".join(segments)

    @arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        cleaned_texts = (
            strip_spans(text.as_py() or b"", doc_spans)
            for text, doc_spans in zip(texts, spans.to_pylist())
        )
        return pa.array(cleaned_texts, pa.binary(), size=len(texts))

    return remove_spans_udf.asNondeterministic()(
        col("row.text").cast("binary"), "spans"
    )
