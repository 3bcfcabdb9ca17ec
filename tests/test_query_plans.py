"""Test the physical plan properties that determine whether a report scales."""

import re

import pytest

from shelfwise.catalog import discover_queries
from shelfwise.plans.views import STANDARD_REPORTS
from tests.support import executed_nodes

SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)
# Unpartitioned windows are only allowed over low-cardinality keys: days, months or amount buckets.
BOUNDED_ORDERINGS = {"sale_date", "report_date", "month", "_band"}


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name):
        discover_queries()[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", [*STANDARD_REPORTS, "category_performance", "assign_identity"]
)
def test_plans_stay_parallel_and_broadcast_only_small_dimensions(
    plan_of, no_broadcasts, name
):
    plan = plan_of(name)
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]
    broadcast_keys = re.findall(r"\) BroadcastExchange\nInput \[\d+\]: \[(\w+)#", plan)
    assert len(broadcast_keys) == plan.count(") BroadcastExchange")
    assert set(broadcast_keys) <= {"warehouse_id", "supplier_id"}
    unpartitioned_sort_keys = re.findall(
        r"windowspecdefinition\((\w+)#\d+L? (?:ASC|DESC)", plan
    )
    assert set(unpartitioned_sort_keys) <= BOUNDED_ORDERINGS


def test_scans_prune_unused_columns(plan_of):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of("daily_sales_trends")
    )
    column_names = [field.split(":")[0] for field in read_schema.split(",")]
    assert column_names == ["quantity_change", "transaction_type", "transaction_date"]


def test_filters_are_pushed_down(plan_of):
    assert "LessThanOrEqual(transaction_date" in plan_of("category_performance")
    assert "LessThanOrEqual(quantity,0)" in plan_of("check_item_quantities")


@pytest.mark.parametrize("name", ["customer_rfm", "rfm_segment_migration"])
def test_quartiles_use_one_orders_scan_and_one_key_only_sort(spark, sample_dir, name):
    nodes = executed_nodes(discover_queries()[name](spark, sample_dir))
    outputs = [(node.nodeName(), node.output().mkString(",")) for node in nodes]
    assert (
        sum(
            node_name.startswith("Scan") and "total_amount" in columns
            for node_name, columns in outputs
        )
        == 1
    )
    (sorted_columns,) = (
        columns for node_name, columns in outputs if node_name == "Sort"
    )
    assert re.sub(r"#\d+", "", sorted_columns) == "ordering,key"
