"""Test each query against its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from threading import Lock

import pytest

from shelfwise.catalog import discover_queries
from shelfwise.sql_twins import has_reference_sql
from tests.support import assert_column_types, assert_matches_reference_sql, settings

QUERIES = discover_queries()
# These queries register the same session views, so they must not run concurrently.
QUERY_LOCKS = dict.fromkeys(["register_views", "apply_feeds_and_report"], Lock())


@pytest.fixture(
    scope="module", params=["sample", "awkward_without_broadcasts", "empty"]
)
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    """Check the selected queries concurrently, since each is too small to use all cores."""
    data_dir, broadcast_threshold = {
        "sample": (sample_dir, "10m"),
        "awkward_without_broadcasts": (awkward_dir, "-1"),
        "empty": (empty_dir, "10m"),
    }[request.param]
    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["comparisons"] == request.param
    ]

    def check_query(name):
        with QUERY_LOCKS.get(name, nullcontext()):
            result_df = QUERIES[name](spark, data_dir)
        assert_column_types(result_df, name)
        if has_reference_sql(name):
            assert_matches_reference_sql(result_df, name, data_dir)
        else:
            populated_df = (
                result_df.filter("row_count > 0")
                if "row_count" in result_df.columns
                else result_df
            )
            assert populated_df.isEmpty() == (data_dir == empty_dir)

    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}),
        ThreadPoolExecutor(4) as pool,
    ):
        return {name: pool.submit(check_query, name) for name in selected_queries}


@pytest.mark.parametrize("name", QUERIES)
def test_query(comparisons, name):
    comparisons[name].result()
