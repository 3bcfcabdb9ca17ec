"""A string-keyed lookup table, sharded into digest arrays and memory-mapped on every executor."""

from __future__ import annotations

import math
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, pmod, transform, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from shelfwise.llm.digest_array import DigestArray, write_digest_array
from shelfwise.llm.tasks import create_file, create_shared_temp_dir, distribute_library

SHARD_BYTES = 64 * 1024 * 1024


class MappedTable:
    """Lookup table of ``key``/``value`` rows with unique keys, totalling about ``size`` bytes.

    Entries are sharded by digest and written by Spark tasks. Every shard is copied to each
    executor's local disk, so the caller must check the size first.
    """

    def __init__(self, entries: DataFrame, size: int) -> None:
        spark = entries.sparkSession
        distribute_library(spark)
        shard_dir = create_shared_temp_dir(spark, "digests")
        self._value_type = entries.schema["value"].dataType
        self._files: list[str | None] = [None] * (math.ceil(size / SHARD_BYTES) or 1)

        def write_shard(key: tuple, rows: pa.Table) -> pa.Table:
            name = f"digests-{uuid.uuid4().hex}.arrow"
            with create_file(f"{shard_dir}/{name}") as file:
                write_digest_array(file, rows.drop_columns("shard"))
            return pa.table({"shard": [key[0]], "name": [name]})

        shards = (
            entries.select(xxhash64("key").alias("digest"), "key", "value")
            .withColumn("shard", pmod("digest", lit(len(self._files))))
            .groupBy("shard")
        )
        for shard, name in shards.applyInArrow(
            write_shard, "shard long, name string"
        ).collect():
            spark.sparkContext.addFile(f"{shard_dir}/{name}")
            self._files[shard] = name

    def look_up(self, keys_col: str) -> Column:
        """Map each key in an array column to its value, or to null if the key is not found.

        The input column must not contain nulls.
        """
        files = self._files
        value_type = to_arrow_type(self._value_type)

        @arrow_udf(ArrayType(self._value_type))
        def probe_digests(key_lists: pa.Array, digest_lists: pa.Array) -> pa.Array:
            digests = digest_lists.flatten().to_numpy()
            offsets = key_lists.offsets.to_numpy()
            values = _probe(files, key_lists.flatten(), digests, value_type)
            return pa.ListArray.from_arrays(offsets - offsets[0], values)

        # Marked nondeterministic only to stop the optimizer from inlining one lookup into the
        # key expression of the next.
        probe_udf = probe_digests.asNondeterministic()
        return probe_udf(keys_col, transform(keys_col, lambda key: xxhash64(key)))


@lru_cache(maxsize=1024)
def _mapped(name: str) -> DigestArray:
    return DigestArray(SparkFiles.get(name))


def _probe(
    files: list[str | None],
    keys: pa.Array,
    digests: np.ndarray,
    value_type: pa.DataType,
) -> pa.Array:
    # Unmatched keys keep index 0, which points to a null sentinel.
    values = [pa.nulls(1, value_type)]
    value_indices = np.zeros(len(keys), np.int64)
    shards = digests % len(files)
    for shard in filter(files.__getitem__, np.unique(shards)):
        key_indices = np.flatnonzero(shards == shard)
        digest_array = _mapped(files[shard])
        row_indices = digest_array.find(digests[key_indices], keys.take(key_indices))
        key_indices = key_indices[row_indices >= 0]
        row_indices = row_indices[row_indices >= 0]
        value_indices[key_indices] = sum(map(len, values)) + np.arange(len(key_indices))
        values.append(digest_array.entries["value"].take(row_indices).cast(value_type))
    return pa.concat_arrays(values).take(value_indices)
