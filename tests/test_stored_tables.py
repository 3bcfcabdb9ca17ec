"""Tests for stored table commits, quarantine and upserts."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import array, col, explode, lit, when

from shelfwise.runtime.filesystem import HadoopPath
from shelfwise.runtime.scratch import get_shared_folder
from shelfwise.sources.stored import KeyedTable, LogTable, StoredTable
from shelfwise.sources.table_set import SourceError
from tests.support import (
    Interrupted,
    assert_rows,
    interrupted_at,
    operator_row_counts,
    collect_tuples,
)


def test_uncommitted_write_is_invisible_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    table = StoredTable(spark, str(tmp_path / "numbers"))
    table.replace(spark.range(1), "old")
    with interrupted_at(monkeypatch, "numbers"), pytest.raises(Interrupted):
        table.replace(spark.range(5, 7), "new")
    assert_rows(table.read(), "id\n0")
    assert not table.has("new")

    table.replace(spark.range(5, 7), "new")
    table.append(spark.range(9, 10))
    assert_rows(StoredTable(spark, table.path).read(), "id\n5\n6\n9")
    assert table.has("new") and not table.has("old")
    assert len(table.obsolete_folders()) == 2


def test_missing_table_and_invalid_label_raise_errors(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "numbers"))
    with pytest.raises(SourceError, match="no table"):
        table.read()
    with pytest.raises(ValueError, match="label"):
        table.replace(spark.range(1), "../elsewhere")


def test_compaction_preserves_upserts_and_quarantined_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "MAX_CHANGES", 2)
    table = KeyedTable(spark, str(tmp_path / "keyed"), ["key"])

    def make_batch(version, keys):
        return spark.range(1).select(
            explode(lit(keys)).alias("key"), lit(version).alias("v")
        )

    table.replace(make_batch(0, [None, 1, 2, 3]))
    reasons = when(col("key") == 3, array(lit("BAD")))
    table.upsert(make_batch(1, [None, 1, 3]).withColumn("reasons", reasons), "first")
    table.upsert(make_batch(2, [1, 4]))
    assert_rows(table.read(), "key,v\n,1\n1,2\n2,0\n3,0\n4,2")

    table.upsert(make_batch(3, [2]))
    assert_rows(table.read(), "key,v\n,1\n1,2\n2,3\n3,0\n4,2")
    assert collect_tuples(table.rejected()) == [(3, 1, ["BAD"])]
    assert table.has("first")
    obsolete = table.obsolete_folders()
    assert len(obsolete) == 3
    assert not any(
        folder in file for folder in obsolete for file in table.read().inputFiles()
    )


def test_log_table_bounds_file_count_without_listing_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(LogTable, "MAX_CHANGES", 2)
    monkeypatch.delattr(HadoopPath, "names")
    reasons = when(col("id") == 4, array(lit("BAD")))
    file_counts = []
    for i in range(29):
        table = LogTable(spark, str(tmp_path / "log"), spark.range(0).schema)
        table.append(
            spark.range(i, i + 1, 1, 1).withColumn("reasons", reasons), f"n{i}"
        )
        file_counts.append(len(table.offered().inputFiles()))
    assert file_counts[28] <= file_counts[4] + 1 and max(file_counts) <= 8
    assert sorted(collect_tuples(table.read())) == [(n,) for n in range(29) if n != 4]
    assert (
        collect_tuples(table.rejected())
        == collect_tuples(table.offered().filter("id = 4"))
        == [(4, ["BAD"])]
    )
    assert table.has("n0") and table.has("n28") and not table.has("n29")


def test_key_lookup_on_clustered_table_uses_data_skipping(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "keyed"), ["id"], arranged_by=["id"])
    table.replace(spark.range(100_000), ranges=20)
    matched_df = table.read_keys(spark.range(7, 100_000, 60_000))
    assert sum(operator_row_counts(matched_df, "Scan")) < 15_000
    assert_rows(matched_df, "id\n7\n60007")


def make_stub_session(master, conf):
    """Return a SparkSession stub with only the attributes ``get_shared_folder`` uses."""
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_session_requires_checkpoint_dir():
    configured_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///work"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn", {}))


def test_local_session_reuses_one_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = make_stub_session("local[2]", {})
    assert (
        get_shared_folder(session)
        == get_shared_folder(session)
        == str(next(tmp_path.iterdir()))
    )
