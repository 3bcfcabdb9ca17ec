"""Pack documents into fixed-length training sequences by concatenating and chunking.

The first pass tokenizes each partition and stores the token ids with partition-local offsets.
Prefix sums of the per-partition token counts convert these to offsets in a global token stream. The
second pass splits that stream at every multiple of the sequence length. Tokens are never shuffled
in either pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    repeat,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from shelfwise.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from shelfwise.llm.documents import select_id_and_text
from shelfwise.llm.tasks import (
    Columns,
    map_batches,
    checkpoint_to_parquet,
    iter_text_batches,
)
from shelfwise.llm.text import iter_text_slices
from shelfwise.llm.tokens import Vocabulary

ENCODED_SCHEMA = "part int, local_start long, doc_id long, doc_tokens long, ids binary"
PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    "ids binary"
)
ID_BYTES = 4


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, length: int = 1024
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per piece.

    A piece holds ``length`` of the document's ``doc_tokens`` tokens, beginning at ``start``, and is
    placed at ``offset`` in sequence ``sequence_id``. Its ``ids`` are little-endian unsigned 32-bit
    integers. Every token belongs to exactly one piece, and only the last sequence can be partial.

    Input order is preserved. Null or empty text encodes to just the EOS token, or produces no piece
    if the vocabulary has no EOS token. Rows are not deduplicated.
    """
    if length < 1:
        raise ValueError("a sequence needs at least one token")
    encode = partial(_encode_partition, vocabulary=vocabulary)
    encoded = checkpoint_to_parquet(
        map_batches(select_id_and_text(docs), encode, ENCODED_SCHEMA)
    )
    token_counts = dict(
        sorted(encoded.groupBy("part").agg(F.sum("doc_tokens")).collect())
    )
    part_starts = dict(zip(token_counts, accumulate(token_counts.values(), initial=0)))
    return map_batches(
        encoded,
        partial(_split_at_sequence_boundaries, part_starts=part_starts, length=length),
        PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens`` and ordered ``ids`` and ``boundaries``.

    A short sequence is padded to ``length`` unless its token count is a power of two.
    """
    n_tokens = col("n_tokens")
    pad_length = (
        when(bit_count(n_tokens) == 1, 0).otherwise(length - n_tokens).cast("int")
    )
    padding = unhex(repeat(lit(pad_id.to_bytes(ID_BYTES, "little").hex()), pad_length))
    piece_struct = struct("offset", "doc_id", "start", "length", "doc_tokens", "ids")
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            sort_array(collect_list(piece_struct)).alias("all"),
        )
        .select(
            "sequence_id",
            n_tokens,
            concat(
                aggregate("all.ids", lit(b""), lambda acc, ids: concat(acc, ids)),
                padding,
            ).alias("ids"),
            transform("all", lambda piece: piece.dropFields("ids")).alias("boundaries"),
        )
    )


def _encode_partition(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[Columns]:
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    for rows, batch in iter_text_batches(batches):
        ids, offsets = vocabulary.encode(batch)
        nonempty_indices = np.flatnonzero(np.diff(offsets))
        yield {
            "part": np.full(len(nonempty_indices), partition_id),
            "local_start": token_offset + offsets[nonempty_indices],
            "doc_id": rows["doc_id"].take(nonempty_indices),
            "doc_tokens": np.diff(offsets)[nonempty_indices],
            "ids": to_binary_array(ids, np.append(offsets[nonempty_indices], len(ids))),
        }
        token_offset += len(ids)


def _split_at_sequence_boundaries(
    batches: Iterator[pa.RecordBatch], part_starts: dict[int, int], length: int
) -> Iterator[Columns]:
    for record_batch in batches:
        for row_slice, batch in iter_text_slices(record_batch["ids"]):
            rows = record_batch[row_slice]
            doc_lengths = rows["doc_tokens"].to_numpy()
            doc_starts = rows["local_start"].to_numpy() + [
                part_starts[p] for p in rows["part"].tolist()
            ]
            first_seq_ids = doc_starts // length
            n_pieces = (doc_starts + doc_lengths - 1) // length - first_seq_ids + 1

            doc_indices = np.repeat(np.arange(len(rows)), n_pieces)
            seq_ids = concat_ranges(first_seq_ids, n_pieces)
            starts = np.maximum(doc_starts[doc_indices], seq_ids * length)
            ends = np.minimum(
                (doc_starts + doc_lengths)[doc_indices], (seq_ids + 1) * length
            )
            ids = np.frombuffer(
                b"".join(batch.texts), f"<u{batch.lengths[0] // doc_lengths[0]}"
            )
            yield {
                "doc_id": rows["doc_id"].take(doc_indices),
                "start": starts - doc_starts[doc_indices],
                "length": ends - starts,
                "doc_tokens": doc_lengths[doc_indices],
                "sequence_id": seq_ids,
                "offset": starts % length,
                "ids": to_binary_array(
                    ids.astype("<u4"), lengths_to_offsets(ends - starts)
                ),
            }
