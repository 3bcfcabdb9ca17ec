"""Partition sizing by row count, so larger tables produce more tasks rather than larger ones.

Spark sizes tasks by compressed bytes and a fixed number of shuffle partitions. A row of IDs
takes about ten bytes compressed, but well over a hundred during a sort or aggregation.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from shelfwise.runtime.session import estimated_bytes, shuffle_partitions

ROWS_PER_TASK = 500_000
SHUFFLED_BYTES_PER_TASK = 8 * 1024 * 1024
SCANNED_BYTES_PER_TASK = 16 * 1024 * 1024

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_FILE_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
_HASH_JOIN_THRESHOLD_KEY = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"

_lock = threading.Lock()
# Per session, the number of active bounded_tasks contexts and the original settings to restore.
_active_overrides: WeakKeyDictionary[SparkSession, tuple[int, dict]] = (
    WeakKeyDictionary()
)


def estimate_task_count(scan: DataFrame) -> int:
    """Return the number of tasks needed for ``scan``. Runs a count, which is cheap for Parquet."""
    return math.ceil(scan.count() / ROWS_PER_TASK)


@contextmanager
def bounded_tasks(*scans: DataFrame) -> Iterator[None]:
    """Temporarily override the session's partition settings to suit the largest of ``scans``.

    Settings that already give smaller partitions are kept. Overrides are reference-counted
    across threads, and the original settings are restored when the last context exits.
    """
    spark = scans[0].sparkSession
    task_count = estimate_task_count(max(scans, key=estimated_bytes))
    limits = {
        _ADVISORY_PARTITION_SIZE_KEY: SHUFFLED_BYTES_PER_TASK,
        _MAX_PARTITION_BYTES_KEY: SCANNED_BYTES_PER_TASK,
        _FILE_OPEN_COST_KEY: SCANNED_BYTES_PER_TASK // 16,
    }
    with _lock:
        original_settings = {
            key: spark.conf.get(key, None)
            for key in (_SHUFFLE_PARTITIONS_KEY, _HASH_JOIN_THRESHOLD_KEY, *limits)
        }
        ref_count, original_settings = _active_overrides.get(
            spark, (0, original_settings)
        )
        _active_overrides[spark] = ref_count + 1, original_settings
        spark.conf.set(
            _SHUFFLE_PARTITIONS_KEY, max(task_count, shuffle_partitions(spark))
        )
        for key, limit in limits.items():
            spark.conf.set(key, min(limit, _get_conf_bytes(spark, key)))
        # Use a shuffled hash join to avoid sorting when all partitions of one side are this small.
        spark.conf.set(
            _HASH_JOIN_THRESHOLD_KEY,
            max(
                SHUFFLED_BYTES_PER_TASK,
                _get_conf_bytes(spark, _HASH_JOIN_THRESHOLD_KEY),
            ),
        )
    try:
        yield
    finally:
        with _lock:
            ref_count, original_settings = _active_overrides.pop(spark)
            if ref_count > 1:
                _active_overrides[spark] = ref_count - 1, original_settings
            else:
                _restore_settings(spark, original_settings)


def _get_conf_bytes(spark: SparkSession, setting: str) -> int:
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return java_utils.byteStringAsBytes(spark.conf.get(setting))


def _restore_settings(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
