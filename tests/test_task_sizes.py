"""Tests that larger inputs increase the task count rather than task size, with the same results."""

import pytest

from shelfwise.catalog import discover_queries
from shelfwise.plans.publish import write_outputs
from shelfwise.quality.screening import is_accepted, validate_rows
from shelfwise.runtime import sizing
from shelfwise.runtime.session import estimated_bytes
from shelfwise.schema import ORDER_ITEMS, ORDERS, PRODUCTS
from shelfwise.sources.database import Database
from shelfwise.sources.tables import open_raw_tables
from tests.support import (
    Interrupted,
    assert_matches_reference_sql,
    operator_row_counts,
    settings,
    write_tables,
)

TASKS = 30


@pytest.fixture
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def widest_stage(spark, folder, monkeypatch, request):
    """Return a function that runs a job and reports the maximum task count of any stage.

    ``ROWS_PER_TASK`` is lowered so that the order items span ``TASKS`` tasks.
    """
    order_item_count = spark.read.parquet(f"{folder}/order_items.parquet").count()
    context = spark.sparkContext
    coalesce_conf_key = "spark.sql.adaptive.coalescePartitions.enabled"

    def measure_max_stage_tasks(run_job):
        monkeypatch.setattr(sizing, "ROWS_PER_TASK", order_item_count // TASKS)
        context.setJobGroup(request.node.name, "")
        try:
            with settings(spark, {coalesce_conf_key: "false"}):
                run_job()
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
        tracker = context.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(request.node.name))
        stages = (
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        )
        return max(stage.numTasks for stage in stages if stage)

    return measure_max_stage_tasks


def test_conf_is_restored_after_last_overlapping_job_ends(spark):
    original_conf = spark.conf.getAll
    first_scope = sizing.bounded_tasks(spark.range(20 * sizing.ROWS_PER_TASK))
    first_scope.__enter__()
    with pytest.raises(Interrupted), sizing.bounded_tasks(spark.range(1)):
        first_scope.__exit__(None, None, None)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "20"
        raise Interrupted
    assert spark.conf.getAll == original_conf


def test_ledger_reconciliation_task_count_scales_with_rows(spark, folder, widest_stage):
    name = "reconcile_orders_with_ledger"
    query = discover_queries()[name]
    assert (
        widest_stage(
            lambda: assert_matches_reference_sql(query(spark, folder), name, folder)
        )
        >= TASKS
    )


def test_cross_sell_task_count_scales_with_rows(spark, folder, widest_stage):
    name = "cross_sell_partners"
    query = discover_queries()[name]
    assert (
        widest_stage(
            lambda: assert_matches_reference_sql(query(spark, folder), name, folder)
        )
        >= TASKS
    )


def test_database_setup_task_and_file_counts_scale_with_rows(
    spark, folder, widest_stage, tmp_path
):
    assert (
        widest_stage(
            lambda: discover_queries()["setup_database"](spark, folder, tmp_path)
        )
        >= TASKS
    )
    for table_name in ("inventory_ledger", "inventory_ledger_by_product"):
        assert len(list((tmp_path / table_name).rglob("*.parquet"))) >= TASKS


def test_parent_keys_with_underestimated_size_are_not_broadcast(spark, tmp_path):
    rows = [{"order_id": n, "order_item_id": n, "product_id": 0} for n in range(20_000)]
    rows_by_table = {ORDERS: rows, ORDER_ITEMS: rows, PRODUCTS: rows[:1]}
    tables = open_raw_tables(spark, write_tables(tmp_path, rows_by_table))
    size_estimate = estimated_bytes(tables.orders.select("order_id"))
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(2 * size_estimate)}
    ):
        validated_df = validate_rows(
            tables.order_items, ORDER_ITEMS, tables, ORDER_ITEMS.key
        )
        broadcast_row_counts = operator_row_counts(
            validated_df.filter(~is_accepted()), "BroadcastExchange"
        )
    assert max(broadcast_row_counts) == tables.products.count()


def test_report_publishing_task_count_scales_with_rows(
    spark, folder, widest_stage, tmp_path
):
    discover_queries()["store_tables"](spark, folder, tmp_path / "database", times=1)
    database = Database(spark, tmp_path / "database")
    reports = {"lines": lambda: database.read(ORDER_ITEMS).groupBy("order_id").count()}
    assert (
        widest_stage(lambda: write_outputs(database, tmp_path / "reports", reports))
        >= TASKS
    )
