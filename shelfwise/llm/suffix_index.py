"""Incremental corpus index backed by a logarithmic number of suffix arrays.

A *level* is one sparse suffix array: the anchored suffixes of some documents (see ``anchors``),
sorted by prefix and range-partitioned into Parquet files. Each new batch gets its own array, which
is merge-scanned against every level. Levels of similar size are then merged (Bentley and Saxe,
1980), so n suffixes are stored in O(log n) levels and each is rewritten O(log n) times. Adding a
batch neither reads previously indexed text nor shuffles the levels that it scans.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.anchors import SamplingConfig, find_anchors
from shelfwise.llm.arrays import (
    binary_to_matrix,
    is_in_duplicate_run,
    matrix_to_binary,
    is_run_start,
    as_sortable_rows,
)
from shelfwise.llm.documents import row_key, text_column
from shelfwise.llm.tasks import (
    Columns,
    rebatch,
    locate,
    map_batches,
    open_file,
    checkpoint_to_parquet,
    iter_text_batches,
)
from shelfwise.runtime.filesystem import HadoopPath
from shelfwise.runtime.session import shuffle_partitions

SUFFIXES_SCHEMA = "prefix binary, doc_id long, checksum long, position int, behind int, windows int, repeats int"
SCANNED_SCHEMA = f"{SUFFIXES_SCHEMA}, is_indexed boolean, is_matched boolean"
_FILE_RANGES_SCHEMA = "file string, low binary, high binary, size long"
SCAN_ROWS = 250_000
# Target number of stored suffixes per task in a scan or merge.
SUFFIXES_PER_TASK = 10_000_000
# Maximum size ratio at which two levels are treated as equal and merged.
EQUAL_SIZE_RATIO = 1.5
# Small row groups let a scan prune data outside its prefix range.
_FILE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(2 * 1024 * 1024)}


@dataclass(frozen=True)
class Level:
    """A directory of sorted files, each listed by name with its min and max prefix in hex."""

    folder: str
    size: int
    files: list[tuple[str, str, str]]

    def ranges_around(self, prefixes: np.ndarray) -> Iterator[tuple[str, bytes, bytes]]:
        """Yield each file that may contain any of the sorted prefixes, with their min and max."""
        lows, highs = (np.frombuffer(bounds, prefixes.dtype) for bounds in self._edges)
        starts = np.searchsorted(prefixes, lows)
        ends = np.searchsorted(prefixes, highs, "right")
        for file_index in np.flatnonzero(starts < ends):
            candidates = prefixes[starts[file_index] : ends[file_index]]
            yield self.files[file_index][0], candidates[:1].tobytes(), candidates[
                -1:
            ].tobytes()

    @cached_property
    def _edges(self) -> tuple[bytes, bytes]:
        _, lows, highs = zip(*self.files)
        return bytes.fromhex("".join(lows)), bytes.fromhex("".join(highs))


class SuffixIndex:
    """A persistent suffix index in ``folder``, restored from existing state if there is any.

    A batch is committed only when its state file is written, so an interrupted ``add`` is safe to
    retry. Concurrent writers are not supported. Nothing is deleted; see ``obsolete_folders``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sampling: SamplingConfig = SamplingConfig(),
    ) -> None:
        self.sampling = sampling
        self.levels: list[Level] = []
        self._spark = spark
        self._folder = HadoopPath(spark, folder).uri()
        self._batches: dict[str, str] = {}
        if state_files := [
            name for name in HadoopPath(spark, folder).names() if name.endswith(".json")
        ]:
            state = json.loads(
                HadoopPath(spark, f"{self._folder}/{state_files[-1]}").read()
            )
            if SamplingConfig(**state["sampling"]) != sampling:
                raise ValueError(
                    f"the index in {folder} was built with {state['sampling']}"
                )
            self.levels = [Level(**level) for level in state["levels"]]
            self._batches = state["batches"]

    def add(self, name: str, docs: DataFrame) -> None:
        """Index a batch of documents and record its matches, unless ``name`` was already added."""
        if name in self._batches:
            return
        keyed_docs = docs.select(row_key().alias("key"), text_column()).select(
            "key.*", "text"
        )
        suffixes = map_batches(
            keyed_docs, partial(_suffixes, sampling=self.sampling), SUFFIXES_SCHEMA
        )
        # Partition by checksum too, so that a heavily skewed prefix is split across tasks.
        partitioned = _partition_by_range(
            suffixes, self.levels, "prefix", "checksum", "doc_id"
        )
        scan_fn = partial(
            _merge_scan, root=self._folder, levels=self.levels, size=SCAN_ROWS
        )
        new_level = self._write_level(
            map_batches(
                partitioned.sortWithinPartitions("prefix"), scan_fn, SCANNED_SCHEMA
            )
        )

        levels = [*self.levels, new_level] if new_level.size else self.levels
        while len(levels) > 1 and levels[-2].size <= EQUAL_SIZE_RATIO * levels[-1].size:
            levels = [*levels[:-2], self._merge(*levels[-2:])]
        self._commit(levels, {**self._batches, name: new_level.folder})

    def matched_suffixes(self) -> DataFrame:
        """Return all suffixes that share a prefix, possibly with false positives and duplicates."""
        return self._read(*self._batches.values()).filter("is_matched")

    def obsolete_folders(self) -> list[str]:
        """List directories left by merges and interrupted attempts, which the caller may delete."""
        in_use = {*self._batches.values(), *(level.folder for level in self.levels)}
        names = set(HadoopPath(self._spark, self._folder).names()) - in_use
        return sorted(
            f"{self._folder}/{name}" for name in names if name.startswith("level-")
        )

    def _merge(self, older: Level, newer: Level) -> Level:
        suffixes = self._read(older.folder, newer.folder).filter("is_indexed")
        merged = _partition_by_range(
            suffixes, [older, newer], "prefix"
        ).sortWithinPartitions("prefix")
        row_number = F.row_number().over(Window.partitionBy("prefix").orderBy("prefix"))
        return self._write_level(
            merged.withColumn("place", row_number).filter("place = 1").drop("place")
        )

    def _write_level(self, df: DataFrame) -> Level:
        folder = f"level-{uuid.uuid4().hex}"
        level_uri = f"{self._folder}/{folder}"
        checkpoint_to_parquet(df, level_uri, **_FILE_OPTIONS)
        names = [
            name
            for name in HadoopPath(self._spark, level_uri).names()
            if name[0] not in "._"
        ]
        read_stats_fn = partial(_read_file_ranges, folder=level_uri, names=names)
        file_stats = map_batches(
            self._spark.range(len(names)), read_stats_fn, _FILE_RANGES_SCHEMA
        ).collect()
        manifest = sorted(
            (name, low.hex(), high.hex()) for name, low, high, _ in file_stats
        )
        return Level(folder, sum(size for *_, size in file_stats), manifest)

    def _read(self, *folders: str) -> DataFrame:
        if not folders:
            return self._spark.createDataFrame([], SCANNED_SCHEMA)
        paths = (f"{self._folder}/{folder}" for folder in folders)
        return self._spark.read.schema(SCANNED_SCHEMA).parquet(*paths)

    def _commit(self, levels: list[Level], batches: dict[str, str]) -> None:
        state = {
            "sampling": asdict(self.sampling),
            "levels": list(map(asdict, levels)),
            "batches": batches,
        }
        state_uri = f"{self._folder}/state-{len(batches):09d}.json"
        HadoopPath(self._spark, state_uri).create(json.dumps(state))
        self.levels, self._batches = levels, batches


def _partition_by_range(
    suffixes: DataFrame, levels: list[Level], *partition_cols: str
) -> DataFrame:
    """Range-partition the suffixes, with enough partitions for the levels their tasks will scan.

    Spark sizes tasks by the shuffled rows alone, which would leave too few to scan a large level.
    """
    num_partitions = math.ceil(sum(level.size for level in levels) / SUFFIXES_PER_TASK)
    if num_partitions <= 1:
        return suffixes.repartitionByRange(*partition_cols)
    num_partitions = max(num_partitions, shuffle_partitions(suffixes.sparkSession))
    return suffixes.repartitionByRange(num_partitions, *partition_cols)


def _suffixes(
    batches: Iterator[pa.RecordBatch], sampling: SamplingConfig
) -> Iterator[Columns]:
    for rows, batch in iter_text_batches(batches):
        anchors = find_anchors(batch, sampling)
        if not len(anchors.position):
            continue
        doc_indices = batch.owners(anchors.position)
        prefixes = sliding_window_view(batch.data, sampling.depth)[anchors.position]
        yield {
            **vars(anchors),
            "prefix": matrix_to_binary(prefixes),
            "doc_id": rows["doc_id"].take(doc_indices),
            "checksum": rows["checksum"].take(doc_indices),
            "position": anchors.position - batch.starts[doc_indices],
        }


def _merge_scan(
    batches: Iterator[pa.RecordBatch], root: str, levels: list[Level], size: int
) -> Iterator[Columns]:
    """Match a sorted range of new suffixes against the same prefix range in every level.

    All suffixes that share a prefix are flagged as matched, so only one needs to be indexed.
    """
    for rows in rebatch(batches, size):
        prefixes = _get_prefixes(rows)
        is_first = is_run_start(prefixes)
        is_matched = is_in_duplicate_run(is_first) | (rows["repeats"].to_numpy() > 1)
        # The first and last rows may have duplicates in an adjacent range.
        is_matched[[0, -1]] = True

        for level in levels:
            for existing in _read_suffixes_in_range(root, level, prefixes):
                existing_prefixes = _get_prefixes(existing)
                indices = np.searchsorted(prefixes, existing_prefixes)
                has_match = prefixes[indices] == existing_prefixes
                is_matched[indices[has_match]] = True
                newly_matched = existing.filter(
                    has_match & ~existing["is_matched"].to_numpy(zero_copy_only=False)
                )
                yield _with_flags(
                    newly_matched,
                    np.zeros(len(newly_matched), bool),
                    np.ones(len(newly_matched), bool),
                )
        yield _with_flags(rows, is_first, is_matched)


def _read_suffixes_in_range(
    root: str, level: Level, prefixes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = locate(f"{root}/{level.folder}")
    for name, low, high in level.ranges_around(prefixes):
        predicate = (
            ds.field("is_indexed")
            & (ds.field("prefix") >= low)
            & (ds.field("prefix") <= high)
        )
        sorted_file = ds.dataset(
            f"{folder}/{name}", format="parquet", filesystem=filesystem
        )
        yield from filter(
            len, sorted_file.to_batches(filter=predicate, use_threads=False)
        )


def _get_prefixes(rows: pa.RecordBatch) -> np.ndarray:
    return as_sortable_rows(
        binary_to_matrix(rows["prefix"], len(rows["prefix"][0].as_py()))
    )


def _with_flags(
    rows: pa.RecordBatch, is_indexed: np.ndarray, is_matched: np.ndarray
) -> Columns:
    columns = dict(zip(rows.schema.names, rows.columns))
    return {**columns, "is_indexed": is_indexed, "is_matched": is_matched}


def _read_file_ranges(
    batches: Iterator[pa.RecordBatch], folder: str, names: list[str]
) -> Iterator[Columns]:
    """Yield the min, max and count of indexed prefixes for each file selected by ``id``."""
    for name in (
        names[file_index] for rows in batches for file_index in rows["id"].tolist()
    ):
        bounds, size = [], 0
        with open_file(f"{folder}/{name}") as source:
            columns = ["prefix", "is_indexed"]
            for rows in pq.ParquetFile(source).iter_batches(
                columns=columns, use_threads=False
            ):
                prefixes = pc.filter(rows["prefix"], rows["is_indexed"])
                bounds += prefixes[:1].tolist() + prefixes[-1:].tolist()
                size += len(prefixes)
        if size:
            yield {
                "file": [name],
                "low": bounds[:1],
                "high": bounds[-1:],
                "size": [size],
            }
