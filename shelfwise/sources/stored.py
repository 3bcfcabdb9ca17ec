"""Parquet tables with atomic commits, so that writes are safe to retry after any failure.

Every write goes to a new folder, ``commit=<name>``, and is committed only once a marker with the
next sequence number under ``_commits`` references it. Readers therefore never see a partial write,
the previous version stays readable until the new one is complete, and no data is renamed or
deleted, which also suits object stores. A label is an idempotency key for the unit of work behind
a write, such as a micro-batch, so that a restarted job can skip completed work. A table supports
one writer at a time.

Markers and labels are looked up by name and never listed, so the cost of a write is roughly
independent of the length of the commit history.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, desc, lit, row_number, when
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from shelfwise.operators.id_blocks import (
    build_id_bitmaps,
    can_broadcast_bitmaps,
    exclude_ids,
)
from shelfwise.operators.joins import join_null_safe, build_key_range_filter
from shelfwise.runtime.filesystem import HadoopPath
from shelfwise.runtime.session import (
    broadcast_limit,
    estimated_bytes,
    target_file_count,
)
from shelfwise.sources.table_set import SourceError
from shelfwise.sources.watchers import notify_table_changed

REASONS = StructField("reasons", ArrayType(StringType()))

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_MERGED = "merged"
_ACCEPTED, _REJECTED = "accepted", "rejected"
_FOLDER_COLUMNS = (
    StructField("commit", StringType()),
    StructField("disposition", StringType()),
)


class Commit(NamedTuple):
    """Metadata for a completed write, covering commits ``first`` through ``number``.

    ``base`` is the first commit of this version of the table. ``tier`` is the compaction level,
    i.e. how many rounds of compaction produced this commit.
    """

    number: int
    first: int
    base: int
    tier: int
    kind: str
    label: str
    attempt: str

    @classmethod
    def named(cls, name: str) -> Commit:
        parts = name.split("-")
        return cls(*map(int, parts[:4]), *parts[4:])

    @property
    def name(self) -> str:
        return "-".join([f"{self.number:09d}", *map(str, self[1:])])

    @property
    def id(self) -> str:
        """An identifier to use as the label of writes derived from this commit."""
        return f"{self.number:09d}_{self.attempt}"


def compute_input_label(*inputs: object) -> str:
    """Hash the inputs into a deterministic label."""
    return hashlib.sha256(repr([str(value) for value in inputs]).encode()).hexdigest()[
        :16
    ]


class StoredTable:
    """A table that supports atomic overwrites and appends.

    Rows written with a non-null ``reasons`` column go to the commit's quarantine instead of the
    table. Accepted and rejected rows are written in one pass and committed together.

    ``schema`` is the read schema; columns missing from a commit are read as null. It defaults to
    the schema the table was written with. ``max_rows`` limits the rows per file.
    """

    MAX_CHANGES = 5
    _REMEMBERED_MARKERS = 4096

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        *,
        partition_by: Sequence[str] = (),
        arranged_by: Sequence[str] = (),
        max_rows: int = 0,
    ) -> None:
        self.spark = spark
        self.path = path
        self._declared_schema = self._schema = schema
        self._partition_by = list(partition_by)
        self._arranged_by = list(arranged_by)
        self._max_rows = max_rows
        self._markers: dict[int, Commit] = {}

    def exists(self) -> bool:
        return self._marker(1).exists()

    def latest(self) -> Commit | None:
        """Find the latest commit by exponential search from the latest cached one."""
        lower_bound = max(self._markers, default=0)
        step = 1
        while self._marker(lower_bound + step).exists():
            lower_bound, step = lower_bound + step, 2 * step
        candidates = range(lower_bound + 1, lower_bound + step)
        number = lower_bound + bisect_left(
            candidates, True, key=lambda n: not self._marker(n).exists()
        )
        return self._commit(number) if number else None

    def commits(self) -> list[Commit]:
        """Return the latest snapshot and all subsequent changes, excluding compactions."""
        latest = self.latest()
        numbers = range(latest.base, latest.number + 1) if latest else ()
        return [
            commit for commit in map(self._commit, numbers) if commit.kind != _MERGED
        ]

    def changes(self) -> list[Commit]:
        """Return the commits appended since the last overwrite."""
        return [commit for commit in self.commits() if commit.kind == _CHANGES]

    def layers(self) -> list[Commit]:
        """Return the fewest commits covering the table; compactions supersede their inputs."""
        layers = [self._required_latest()]
        while layers[-1].first > layers[-1].base:
            layers.append(self._commit(layers[-1].first - 1))
        return layers[::-1]

    def labelled(self, label: str) -> Commit | None:
        """Look up a commit by label, even if the table has since been overwritten."""
        pointer = self._pointer(label)
        number = int(pointer.read() or 0) if pointer.exists() else 0
        commit = self._commit(number) if self._marker(number).exists() else None
        return commit if commit and commit.label == label else None

    def has(self, label: str) -> bool:
        """Return whether the current table version includes the commit with this label."""
        commit = self.labelled(label)
        return commit is not None and commit.number >= self._required_latest().base

    def folder(self, commit: Commit) -> str:
        return f"{self.path}/commit={commit.name}"

    def rows_folder(self, commit: Commit) -> str:
        """Return the path to a commit's accepted rows, readable by other tools as plain Parquet."""
        return f"{self.folder(commit)}/disposition={_ACCEPTED}"

    def obsolete_folders(self) -> list[str]:
        """List superseded and uncommitted folders, safe to delete once no job uses the table."""
        names = HadoopPath(self.spark, self.path).names()
        commits = set(self.commits())
        layers = set(self.layers() if commits else ())
        commit_folders = {
            f"{self.path}/{name}" for name in names if name.startswith("commit=")
        }
        unreferenced = commit_folders - set(map(self.folder, commits | layers))
        return sorted([*unreferenced, *map(self.rows_folder, commits - layers)])

    def replace(
        self, df: DataFrame, label: str = "", *, ranges: int | None = None
    ) -> Commit:
        """Overwrite the table, optionally range-partitioning it into ``ranges`` sorted files.

        Each file then covers its own range of the table's ``arranged_by`` columns, so Parquet
        statistics enable data skipping for filters on the leading column.
        """
        return self._write(df, _SNAPSHOT, label, ranges)

    def append(self, df: DataFrame, label: str = "") -> Commit:
        """Append rows. For idempotency across restarts, check ``has(label)`` first."""
        return self._write(df, _CHANGES, label)

    def read(self) -> DataFrame:
        return self.read_commits(self.layers())

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the accepted rows of the given commits."""
        return self._scan(commits, self._row_schema(), _ACCEPTED).drop("commit")

    def rejected(self, schema: StructType | None = None) -> DataFrame:
        """Read quarantined rows with their ``reasons``; ``schema`` overrides the table schema."""
        read_schema = StructType([*(schema or self._row_schema()), REASONS])
        commits = self.commits() or [self._required_latest()]
        return self._scan(commits, read_schema, _REJECTED).drop("commit")

    def appended(self) -> DataFrame:
        """Read all rows appended since the last overwrite; rejected rows have ``reasons``."""
        read_schema = StructType([*self._row_schema(), REASONS])
        return self._scan(self.changes(), read_schema, _ACCEPTED, _REJECTED).drop(
            "commit"
        )

    def _marker(self, number: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/_commits/{number:09d}")

    def _pointer(self, label: str) -> HadoopPath:
        """Return the file that stores the commit number last attempted with this label."""
        return HadoopPath(self.spark, f"{self.path}/_labels/{label}")

    def _commit(self, number: int) -> Commit:
        if number not in self._markers:
            if len(self._markers) >= self._REMEMBERED_MARKERS:
                self._markers.clear()
            self._markers[number] = Commit.named(self._marker(number).read())
        return self._markers[number]

    def _required_latest(self) -> Commit:
        latest = self.latest()
        if latest is None:
            raise SourceError(f"no table has been stored at {self.path}")
        return latest

    def _due_for_merge(self) -> list[Commit]:
        """Return the latest layers to compact, once more than ``MAX_CHANGES`` share a tier.

        Tiered compaction leaves O(log n) layers after n writes and rewrites each row O(log n)
        times.
        """
        candidates = self.layers()[-self.MAX_CHANGES - 1 :] if self.exists() else []
        is_tier_full = (
            len(candidates) > self.MAX_CHANGES
            and candidates[0].tier == candidates[-1].tier
        )
        return candidates if is_tier_full else []

    def _row_schema(self) -> StructType:
        if self._schema is None:
            latest_folder = self.folder(self._required_latest())
            latest_df = self.spark.read.parquet(latest_folder)
            self._schema = latest_df.drop("disposition", REASONS.name).schema
        return self._schema

    def _scan(
        self, commits: Sequence[Commit], schema: StructType, *dispositions: str
    ) -> DataFrame:
        return (
            self.spark.read.schema(StructType([*schema, *_FOLDER_COLUMNS]))
            .option("basePath", self.path)
            .parquet(*map(self.folder, commits))
            .filter(col("disposition").isin(*dispositions))
            .select(*schema.names, "commit")
        )

    def _write(
        self,
        df: DataFrame,
        kind: str,
        label: str,
        ranges: int | None = None,
        source_commits: Sequence[Commit] = (),
    ) -> Commit:
        if not re.fullmatch(r"\w*", label, re.ASCII):
            raise ValueError(
                f"a label may hold only letters, digits and underscores: {label!r}"
            )
        latest = self.latest()
        number = latest.number + 1 if latest else 1
        base = latest.base if latest and kind != _SNAPSHOT else number
        first, tier = (
            (source_commits[0].first, source_commits[0].tier + 1)
            if source_commits
            else (number, 0)
        )
        commit = Commit(number, first, base, tier, kind, label, uuid.uuid4().hex[:8])
        self._schema = self._declared_schema or df.drop(REASONS.name).schema

        if REASONS.name in df.columns:
            disposition = when(col(REASONS.name).isNull(), _ACCEPTED).otherwise(
                _REJECTED
            )
            df = df.withColumn("disposition", disposition)
            folder = self.folder(commit)
            partition_by = ["disposition", *self._partition_by]
        else:
            folder = self.rows_folder(commit)
            partition_by = self._partition_by
        if ranges and self._arranged_by:
            df = df.repartitionByRange(ranges, *self._partition_by, *self._arranged_by)
        elif source_commits:
            df = df.coalesce(ranges)
        if self._arranged_by and (ranges or kind == _CHANGES):
            df = df.sortWithinPartitions(*partition_by, *self._arranged_by)
        writer = df.write.partitionBy(*partition_by)
        if self._max_rows:
            writer = writer.option("maxRecordsPerFile", self._max_rows)
        writer.parquet(folder)
        self._publish(commit)
        return commit

    def _publish(self, commit: Commit) -> None:
        if commit.label:
            self._pointer(commit.label).overwrite(str(commit.number))
        self._marker(commit.number).create(commit.name)
        notify_table_changed(self.spark, self.path)


class LogTable(StoredTable):
    """A table for long-running streaming appends that compacts small commits automatically."""

    def append(self, df: DataFrame, label: str = "") -> Commit:
        while to_compact := self._due_for_merge():
            compacted_df = self._offered(to_compact)
            self._write(
                compacted_df, _MERGED, "", target_file_count(compacted_df), to_compact
            )
        return super().append(df, label)

    def offered(self) -> DataFrame:
        """Read both accepted and rejected rows; rejected rows have ``reasons``."""
        return self._offered(self.layers())

    def _offered(self, commits: Sequence[Commit]) -> DataFrame:
        read_schema = StructType([*self._row_schema(), REASONS])
        return self._scan(commits, read_schema, _ACCEPTED, _REJECTED).drop("commit")


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Reads apply the latest change for each key to the base layer. Layers are compacted as they
    accumulate, which bounds read amplification.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: StructType | None = None,
        *,
        arranged_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema, arranged_by=arranged_by)
        self.key = list(key)

    def upsert(self, df: DataFrame, label: str = "") -> Commit:
        """Insert or replace whole rows. Keys must be unique in ``df``."""
        while to_compact := self._due_for_merge():
            self._write(
                self._overlaid(to_compact),
                _MERGED,
                "",
                target_file_count(self.read_commits(to_compact)),
                to_compact,
            )
        return self.append(df, label)

    def read(self) -> DataFrame:
        return self._overlaid(self.layers())

    def read_keys(self, wanted: DataFrame) -> DataFrame:
        """Read the current rows for the keys in ``wanted``.

        If the table is clustered by its key, which must then be an ID, the scan is pruned by
        key range.
        """
        keys_df = wanted.select(*self.key).distinct()
        range_filter = (
            build_key_range_filter(wanted, self.key[0])
            if self._arranged_by == self.key
            else lit(True)
        )

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return join_null_safe(
                df.filter(range_filter), keys_df, self.key, "left_semi"
            )

        return self._overlaid(self.layers(), filter_by_keys)

    def _overlaid(
        self,
        layers: Sequence[Commit],
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        base_layer, *change_layers = layers
        base_df = key_filter(self.read_commits([base_layer]))
        if not change_layers:
            return base_df
        changes_df = key_filter(
            self._scan(change_layers, self._row_schema(), _ACCEPTED)
        )
        unchanged_df = self._without_keys(base_df, changes_df.select(*self.key))
        if len(change_layers) > 1:
            version_rank = row_number().over(
                Window.partitionBy(*self.key).orderBy(desc("commit"))
            )
            changes_df = changes_df.withColumn("_age", version_rank).filter(
                col("_age") == 1
            )
        return unchanged_df.unionByName(changes_df.select(*base_df.columns))

    def _without_keys(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Anti-join ``df`` with ``keys_df`` on the table's key.

        An ID set too large to broadcast may still fit as bitmaps, which avoids shuffling ``df``
        and preserves its clustering.
        """
        key = self.key[0]
        is_id_key = [field.dataType for field in keys_df.schema] == [LongType()]
        exceeds_broadcast_limit = (
            0 < broadcast_limit(self.spark) < estimated_bytes(keys_df)
        )
        if (
            is_id_key
            and exceeds_broadcast_limit
            and can_broadcast_bitmaps(keys_df, key)
        ):
            return exclude_ids(df, key, broadcast(build_id_bitmaps(keys_df, key)))
        return join_null_safe(df, keys_df, self.key, "left_anti")
