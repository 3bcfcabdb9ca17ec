"""SparkSession creation, configuration helpers and size estimates."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when the smaller side fits in each task.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Small shuffles often feed steps that multiply rows, so limit coalescing to keep parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A single session needs no artifact isolation, and the extra class loader slows codegen.
    "spark.sql.artifact.isolation.enabled": "false",
    # Micro-batches and iterations reuse more generated code than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MIN_FILE_BYTES = 64 * 1024
MAX_FILE_BYTES = 128 * 1024 * 1024


def start_session(
    app_name: str = "shelfwise",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. The library doesn't require them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that aren't already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: close for file scans, but far too high after joins."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_limit(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    return estimated_bytes(rows) <= broadcast_limit(rows.sparkSession)


def target_file_count(scan: DataFrame) -> int:
    """Return the output file count for rewriting a scan: one per core, within file size limits."""
    size = estimated_bytes(scan)
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return max(
        min(cores, math.ceil(size / MIN_FILE_BYTES)),
        math.ceil(size / MAX_FILE_BYTES),
        1,
    )
