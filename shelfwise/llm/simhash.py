"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct
from xxhash import xxh64_intdigest

from shelfwise.llm.arrays import lengths_to_offsets, concat_ranges
from shelfwise.llm.documents import row_key, text_column, row_struct
from shelfwise.llm.hamming import find_hamming_edges
from shelfwise.llm.tasks import Columns, checkpoint_to_parquet, make_text_udf
from shelfwise.llm.text import NON_SPACE, WHITE_SPACE, TextBatch
from shelfwise.operators.graphs import connected_components
from shelfwise.operators.joins import lookup_join

SEED = 42
_WHITESPACE_TO_SPACE = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE))
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return each document's ``fingerprint`` (a signed long) and its group's ``component_id``.

    Text is split on ASCII whitespace, and A to Z are lowercased. A fingerprint bit is set if it is
    set in the XXH64 hash of more than half of the shingles, counting duplicates. A text with fewer
    than ``shingle_words`` words is a single shingle, and a text with no words has fingerprint zero.

    Fingerprints within Hamming distance ``radius`` share an edge, and each connected component is
    a group. Its ID is its smallest ``doc_id``, which is null only if all of them are null.
    """
    return _with_representatives(docs, shingle_words, radius).select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` group, choosing the smallest ID.

    Null IDs sort last, and ties are broken by a checksum of the text.
    """
    representatives = _select_representatives(
        _assign_groups(docs, shingle_words, radius)
    ).select(col("leader").alias("key"))
    return (
        docs.select(row_key().alias("key"), row_struct())
        .dropDuplicates(["key"])
        .join(checkpoint_to_parquet(representatives), "key")
        .select("row.*")
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    assignments = checkpoint_to_parquet(_assign_groups(docs, shingle_words, radius))
    return lookup_join(
        assignments, _select_representatives(assignments), "group", spread_by="key"
    )


def _assign_groups(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``group`` (its group's lowest fingerprint)."""
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    fingerprint_col = make_text_udf(docs.sparkSession, fingerprint_fn, "value long")(
        text_column()
    )["value"]
    fingerprints = checkpoint_to_parquet(
        docs.select(row_key().alias("key"), fingerprint_col.alias("fingerprint"))
    )
    edges = find_hamming_edges(fingerprints, radius)
    components = connected_components(edges, "one", "other").toDF(
        "fingerprint", "component"
    )
    return lookup_join(
        fingerprints, components, "fingerprint", "left", spread_by="key"
    ).select("key", "fingerprint", coalesce("component", "fingerprint").alias("group"))


def _select_representatives(assignments: DataFrame) -> DataFrame:
    min_sort_key = F.min(struct(isnull("key.doc_id"), "key"))
    return assignments.groupBy("group").agg(min_sort_key["key"].alias("leader"))


def _compute_fingerprints(batch: TextBatch, shingle_words: int) -> Columns:
    words = batch.words(NON_SPACE)
    normalized = np.frombuffer(
        batch.raw.lower().translate(_WHITESPACE_TO_SPACE), np.uint8
    )
    keep_mask = normalized != ord(" ")
    keep_mask[words.ends] = True
    joined_words = normalized[keep_mask].tobytes()
    word_starts = lengths_to_offsets(words.ends - words.starts + 1)

    shingle_sizes = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(words.counts > 0, words.counts - shingle_sizes + 1, 0)
    first_words = concat_ranges(words.offsets[:-1], shingle_counts)
    starts = word_starts[first_words]
    ends = word_starts[first_words + np.repeat(shingle_sizes, shingle_counts)] - 1
    shingles = zip(memoryview(starts), memoryview(ends))
    digests = (
        xxh64_intdigest(joined_words[start:end], SEED) for start, end in shingles
    )
    hash_bytes = (
        np.fromiter(digests, "<u8", len(first_words)).view(np.uint8).reshape(-1, 8)
    )

    bin_offsets = np.repeat(np.arange(len(batch)) * 256, shingle_counts)
    bit_counts = np.hstack(
        [
            np.bincount(bin_offsets + column, minlength=len(batch) * 256).reshape(
                -1, 256
            )
            @ _BYTE_TO_BITS
            for column in hash_bytes.T
        ]
    )
    fingerprint_bytes = np.packbits(
        2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return {"value": fingerprint_bytes.view("<i8").ravel()}
