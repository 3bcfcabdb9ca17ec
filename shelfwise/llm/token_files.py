"""Compressed token id files with random access to individual documents.

A dataset is a folder of shards in the seekable format, plus a ``manifest.parquet`` that lists them.
A shard stores each document as one frame of little-endian token ids. Its footer metadata holds the
token id width, the number of documents with a null ``doc_id`` (stored first), and the ``doc_id``
values of the rest.

Each task attempt writes a uniquely named file, and only successful attempts enter the manifest.
A lost executor can therefore leave an orphan file, but never a partial or duplicate shard. The
manifest is committed last and atomically, so an interrupted export can't be read and can be rerun.
"""

from __future__ import annotations

import io
import struct
import uuid
from collections.abc import Collection, Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from shelfwise.llm.arrays import to_binary_array, lengths_to_offsets, is_run_start
from shelfwise.llm.documents import select_id_and_text
from shelfwise.llm.seekable import SeekableReader, SeekableWriter
from shelfwise.llm.tasks import (
    Columns,
    create_file,
    map_batches,
    open_file,
    checkpoint_to_parquet,
    iter_text_batches,
)
from shelfwise.llm.tokens import Vocabulary
from shelfwise.runtime.filesystem import HadoopPath

SHARDS_SCHEMA = "shard int, file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
MANIFEST_SCHEMA = f"{SHARDS_SCHEMA}, start long"
MANIFEST_FILE = "manifest.parquet"
DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_METADATA_HEADER = struct.Struct("<BQ")
_TOKENS_PER_BATCH = 1_000_000


class TokenShard:
    """Reader for a single shard. Training jobs can use it on its own, without a SparkSession."""

    def __init__(self, file: BinaryIO) -> None:
        self._frames = SeekableReader(file)
        metadata = self._frames.note()
        id_width, null_count = _METADATA_HEADER.unpack_from(metadata)
        self._id_type = np.dtype(f"<u{id_width}")
        non_null_ids = pa.array(np.frombuffer(metadata[_METADATA_HEADER.size :], "<i8"))
        self.doc_ids = pa.concat_arrays(
            [pa.nulls(null_count, pa.int64()), non_null_ids]
        )
        self.lengths = self._frames.content_sizes // id_width

    def __len__(self) -> int:
        return len(self.lengths)

    def __getitem__(self, number: int) -> np.ndarray:
        """Return the n-th document's token ids, reading and decompressing only its frame."""
        return np.frombuffer(
            self._frames.content(range(len(self))[number]), self._id_type
        )

    def find(self, doc_ids: Collection[int]) -> np.ndarray:
        """Return the indices of the documents whose id is in ``doc_ids``."""
        non_null_ids = self.doc_ids.drop_null().to_numpy()
        return (
            np.flatnonzero(np.isin(non_null_ids, list(doc_ids)))
            + self.doc_ids.null_count
        )


def write_token_files(
    docs: DataFrame, vocabulary: Vocabulary, folder: str, level: int = 3
) -> DataFrame:
    """Tokenize documents, write shards in ascending ``doc_id`` order and return the manifest.

    Null ids sort first, and ties are broken by a hash of the text. A null or empty text encodes to
    just the end id. Raises ``FileExistsError`` if the folder already contains a dataset.
    """
    folder = HadoopPath(docs.sparkSession, folder).uri()
    manifest_path = HadoopPath(docs.sparkSession, f"{folder}/{MANIFEST_FILE}")
    if manifest_path.exists():
        raise FileExistsError(f"{folder} already holds token files")
    sort_keys = "doc_id", xxhash64("text")
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write = partial(_write_shard, vocabulary=vocabulary, folder=folder, level=level)

    shards = (
        checkpoint_to_parquet(map_batches(sorted_docs, write, SHARDS_SCHEMA))
        .toArrow()
        .sort_by("shard")
    )
    starts = lengths_to_offsets(shards["n_tokens"].to_numpy())[:-1]
    buffer = io.BytesIO()
    pq.write_table(shards.append_column("start", pa.array(starts)), buffer)
    manifest_path.create(buffer.getvalue())
    return read_manifest(docs.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard of a committed dataset; ``start`` is its global token offset."""
    manifest_path = HadoopPath(spark, f"{folder}/{MANIFEST_FILE}")
    if not manifest_path.exists():
        raise FileNotFoundError(f"{folder} holds no finished token files")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path.uri())


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read all documents in a dataset, or only those in ``doc_ids``, verifying their checksums.

    ``start`` is the document's global token offset, and ``ids`` holds its ``n_tokens`` token ids
    as little-endian unsigned 32-bit integers. Document ids not in the dataset are ignored.
    """
    folder = HadoopPath(spark, folder).uri()
    shards = read_manifest(spark, folder)
    requested_ids = None
    if doc_ids is not None:
        requested_ids = np.array(sorted(doc_ids), np.int64)
        shards = map_batches(
            shards, partial(_prune_shards, wanted=requested_ids), MANIFEST_SCHEMA
        )
    read = partial(_read_shards, folder=folder, wanted=requested_ids)
    return map_batches(
        shards.repartition(max(shards.count(), 1)), read, DOCUMENTS_SCHEMA
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, folder: str, level: int
) -> Iterator[Columns]:
    if (first_batch := next(batches, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    file_name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}.zst"
    doc_id_chunks, n_tokens = [], 0
    with create_file(f"{folder}/{file_name}") as file:
        writer = SeekableWriter(file, level)
        for record_batch, text_batch in iter_text_batches(
            chain([first_batch], batches)
        ):
            token_ids, offsets = vocabulary.encode(text_batch)
            for content in to_binary_array(token_ids, offsets).to_pylist():
                writer.add(content)
            # Copy the ids, since a slice would keep the batch's texts in memory.
            doc_id_chunks.append(pa.concat_arrays([record_batch["doc_id"]]))
            n_tokens += len(token_ids)
        doc_ids = pa.concat_arrays(doc_id_chunks)
        non_null_ids = doc_ids.drop_null().to_numpy().astype("<i8")
        header = _METADATA_HEADER.pack(vocabulary.id_type.itemsize, doc_ids.null_count)
        writer.finish(header + non_null_ids.tobytes())
    yield {
        "shard": [shard_id],
        "file": [file_name],
        "first_doc_id": non_null_ids[:1].tolist() or [None],
        "last_doc_id": non_null_ids[-1:].tolist() or [None],
        "n_documents": [len(doc_ids)],
        "n_tokens": [n_tokens],
    }


def _prune_shards(
    batches: Iterator[pa.RecordBatch], wanted: np.ndarray
) -> Iterator[Columns]:
    """Yield the manifest rows whose id range contains an id in ``wanted``, which must be sorted."""
    for batch in batches:
        shards_with_ids = batch.drop_null()
        start = np.searchsorted(wanted, shards_with_ids["first_doc_id"].to_numpy())
        end = np.searchsorted(
            wanted, shards_with_ids["last_doc_id"].to_numpy(), "right"
        )
        yield shards_with_ids.filter(start < end).to_pydict()


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str, wanted: np.ndarray | None
) -> Iterator[Columns]:
    for manifest_row in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{folder}/{manifest_row['file']}") as file:
            shard = TokenShard(file)
            starts = manifest_row["start"] + lengths_to_offsets(shard.lengths)
            doc_indices = (
                np.arange(len(shard)) if wanted is None else shard.find(wanted)
            )
            batch_starts = np.flatnonzero(
                is_run_start(starts[doc_indices] // _TOKENS_PER_BATCH)
            )
            for indices in np.split(doc_indices, batch_starts)[1:]:
                token_ids = np.concatenate(
                    [shard[index] for index in indices], dtype="<u4"
                )
                yield {
                    "doc_id": shard.doc_ids.take(indices),
                    "start": starts[indices],
                    "n_tokens": shard.lengths[indices],
                    "ids": to_binary_array(
                        token_ids, lengths_to_offsets(shard.lengths[indices])
                    ),
                }
