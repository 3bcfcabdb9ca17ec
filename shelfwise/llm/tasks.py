"""Utilities for running NumPy code in Spark tasks on Arrow batches of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import shelfwise
from shelfwise.llm.text import BATCH_BYTES, TextBatch, iter_text_slices
from shelfwise.runtime.filesystem import HadoopPath
from shelfwise.runtime.scratch import create_scratch_folder
from shelfwise.runtime.session import default_settings

Columns = Mapping[str, Any]

_ARCHIVE_NAME = "shelfwise-library.zip"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def create_shared_temp_dir(spark: SparkSession, purpose: str) -> str:
    """Create a temporary directory on shared storage and return a URI that ``locate`` accepts."""
    return HadoopPath(spark, create_scratch_folder(spark, purpose)).uri()


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a shared storage URI to a PyArrow filesystem and path."""
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(), str(Path(uri.removeprefix("file:")).absolute())
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def create_file(uri: str) -> pa.NativeFile:
    filesystem, path = locate(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = locate(uri)
    return filesystem.open_input_file(path)


def checkpoint_to_parquet(
    df: DataFrame, folder: str | None = None, **options: str
) -> DataFrame:
    """Materialize the DataFrame as Parquet on shared storage and read it back.

    The files survive executor loss, so upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    folder = folder or f"{create_scratch_folder(spark, 'step')}/rows"
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**options).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, so they need not install it."""
    sc = spark.sparkContext
    if any(name.endswith(_ARCHIVE_NAME) for name in sc.listFiles):
        return
    package_dir = Path(shelfwise.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    archive_uri = f"{create_shared_temp_dir(spark, 'library')}/{_ARCHIVE_NAME}"
    HadoopPath(spark, archive_uri).create(buffer.getvalue())
    sc.addPyFile(archive_uri)


def make_text_udf(
    spark: SparkSession,
    batch_fn: Callable[[TextBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``batch_fn`` and returns one struct per text."""
    distribute_library(spark)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def measure_texts(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_arrays:
            for _, batch in iter_text_slices(texts, batch_bytes):
                yield _to_record_batch(batch_fn(batch), arrow_schema).to_struct_array()

    # Marked nondeterministic only to stop the optimizer duplicating the call in downstream filters.
    return measure_texts.asNondeterministic()


def map_batches(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``partition_fn``, which yields named columns, to each partition's Arrow batches."""
    distribute_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in partition_fn(batch for batch in batches if batch.num_rows):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES
) -> Iterator[tuple[pa.RecordBatch, TextBatch]]:
    """Yield row slices of bounded size, each paired with its ``text`` column as a single buffer."""
    for rows in batches:
        for row_slice, batch in iter_text_slices(rows["text"], limit):
            yield rows[row_slice], batch


def rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of ``size``, preserving order. The last batch may be smaller."""
    pending, pending_rows = [], 0
    for batch in batches:
        while pending_rows + batch.num_rows >= size:
            yield pa.concat_batches([*pending, batch[: size - pending_rows]])
            batch = batch[size - pending_rows :]
            pending = []
            pending_rows = 0
        pending.append(batch)
        pending_rows += batch.num_rows
    if pending_rows:
        yield pa.concat_batches(pending)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema], schema
    )
