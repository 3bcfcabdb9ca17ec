"""Run pipeline stages with Parquet checkpoints so that an interrupted run can resume."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.tasks import checkpoint_to_parquet
from shelfwise.runtime.filesystem import HadoopPath

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    stages: Iterable[tuple[str, Stage]],
    docs: DataFrame,
    data_dir: str,
    folder: str,
    input_version: str,
) -> DataFrame:
    """Run each named stage on the previous stage's checkpoint and return the final result.

    ``input_version`` is any string that changes when the data does. A stage is skipped if it has
    already completed in ``folder`` for the same input version and upstream results. Nothing is
    overwritten: a stage writes to a directory named after it (``name-2`` and so on if an earlier
    attempt left one), then records that directory in a marker under ``_finished``. Concurrent runs
    are not supported.
    """
    spark = docs.sparkSession
    lineage_hash = hashlib.sha256(input_version.encode())
    for name, stage in stages:
        marker = HadoopPath(
            spark, f"{folder}/_finished/{name}-{lineage_hash.hexdigest()[:16]}"
        )
        if not marker.exists():
            attempt_dir = _get_unique_name(HadoopPath(spark, folder), name)
            checkpoint_to_parquet(
                stage(spark, docs, data_dir), f"{folder}/{attempt_dir}"
            )
            marker.create(attempt_dir)
        checkpoint_dir = marker.read()
        docs = spark.read.parquet(f"{folder}/{checkpoint_dir}")
        lineage_hash.update(f"/{checkpoint_dir}".encode())
    return docs


def _get_unique_name(folder: HadoopPath, name: str) -> str:
    existing_names = set(folder.names())
    candidates = chain([name], (f"{name}-{suffix}" for suffix in count(2)))
    return next(
        candidate for candidate in candidates if candidate not in existing_names
    )
