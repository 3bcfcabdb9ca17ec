"""Scratch directories and checkpoints on the cluster's shared storage."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfwise.runtime.filesystem import HadoopPath

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwise-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary directory on shared storage that is deleted when the application exits."""
    path = f"{get_shared_folder(spark)}/shelfwise-{purpose}-{uuid.uuid4().hex}"
    HadoopPath(spark, path).remove_at_exit()
    return path


def resolve_output_folder(spark: SparkSession, target: str | None) -> str:
    """Return a job's output directory: ``target``, or a new scratch directory for a dry run."""
    return str(target) if target else create_scratch_folder(spark, "job")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet on shared storage and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, so the result is broadcast only if it really is small.
    """
    return IterationCheckpointer().advance(df)


class IterationCheckpointer:
    """Checkpoints an iterative computation to shared storage, keeping only the latest result."""

    def __init__(self) -> None:
        self._latest: HadoopPath | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and delete the previous checkpoint, invalidating its DataFrame."""
        spark = df.sparkSession
        path = f"{create_scratch_folder(spark, 'step')}/rows"
        df.write.parquet(path)
        if self._latest is not None:
            self._latest.remove()
        self._latest = HadoopPath(spark, path)
        return spark.read.schema(df.schema).parquet(path)
