"""Parquet file streaming sources for tables and feeds."""

from __future__ import annotations

import json
import math
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfwise.runtime.filesystem import HadoopPath
from shelfwise.runtime.session import MAX_FILE_BYTES, estimated_bytes, target_file_count
from shelfwise.schema import Table
from shelfwise.sources.stored import StoredTable
from shelfwise.sources.table_set import SourceError
from shelfwise.sources.tables import read_files, table_path

MIN_ROWS_PER_TASK = 60_000


def file_stream(
    spark: SparkSession, path: str, table: Table, batch_bytes: int | None = None
) -> DataFrame:
    """Stream existing and newly arriving files from a folder with the declared schema.

    Each micro-batch is limited to ``batch_bytes``, capped at one full-size task per core.
    """
    max_bytes = min(batch_bytes or math.inf, _max_batch_bytes(spark))
    reader = spark.readStream.schema(table.struct).option(
        "maxBytesPerTrigger", max_bytes
    )
    return reader.parquet(str(path))


def replay_as_stream(
    spark: SparkSession, data_dir: str, table: Table, folder: str, batches: int
) -> DataFrame:
    """Replay a table as a stream, emitting each file once across all runs of the job in ``folder``.

    Files are streamed in place, but a file can't span micro-batches. If the first run finds too
    few files for about ``batches`` batches, they are split into smaller staged files, and changing
    the originals afterwards is an error. Files that arrive later are never staged.
    """
    df = read_files(spark, data_dir, table)
    path = table_path(data_dir, table)
    staging_dir = f"{folder}/input_{table.name}"
    files_to_split = _get_files_to_split(df, staging_dir, batches)
    streams = (
        [_stream_split_files(spark, files_to_split, table, staging_dir, batches)]
        if files_to_split
        else []
    )
    if HadoopPath(spark, path).is_folder():
        source_stream = file_stream(
            spark, path, table, math.ceil(estimated_bytes(df) / batches)
        )
        excluded_uris = [HadoopPath(spark, file).uri() for file in files_to_split]
        streams.append(
            source_stream.filter(~col("_metadata.file_path").isin(excluded_uris))
        )
    return reduce(DataFrame.unionByName, streams)


def _get_files_to_split(df: DataFrame, staging_dir: str, batches: int) -> list[str]:
    """Return the files to split. Later runs must reuse the selection saved by the first run."""
    spark = df.sparkSession
    manifest = HadoopPath(spark, f"{staging_dir}/_divided")
    if not manifest.exists():
        files = df.inputFiles()
        files_to_split = files if len(files) < max(batches, 2) else ()
        manifest.create(
            json.dumps(
                {
                    file: _path_from_uri(spark, file).signature()
                    for file in files_to_split
                }
            )
        )
    signatures = json.loads(manifest.read())
    for file, signature in signatures.items():
        if (
            _path_from_uri(spark, file).exists()
            and _path_from_uri(spark, file).signature() != signature
        ):
            raise SourceError(
                f"{file} has changed since it was streamed; add rows as new files"
            )
    return list(signatures)


def _stream_split_files(
    spark: SparkSession, files: list[str], table: Table, staging_dir: str, batches: int
) -> DataFrame:
    staging_table = StoredTable(spark, staging_dir, table.struct)
    if not staging_table.exists():
        df = spark.read.schema(table.struct).parquet(*map(unquote, files))
        rows_per_batch = math.ceil(df.count() / batches)
        rows_per_file = min(
            rows_per_batch,
            max(MIN_ROWS_PER_TASK, rows_per_batch // target_file_count(df)),
        )
        StoredTable(spark, staging_dir, table.struct, max_rows=rows_per_file).replace(
            df
        )
    staged_df = staging_table.read()
    batches = max(
        batches, math.ceil(estimated_bytes(staged_df) / _max_batch_bytes(spark))
    )
    return (
        spark.readStream.schema(table.struct)
        .option("maxFilesPerTrigger", math.ceil(len(staged_df.inputFiles()) / batches))
        .parquet(staging_table.rows_folder(staging_table.latest()))
    )


def _path_from_uri(spark: SparkSession, uri: str) -> HadoopPath:
    return HadoopPath(spark, unquote(uri))


def _max_batch_bytes(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism * MAX_FILE_BYTES
