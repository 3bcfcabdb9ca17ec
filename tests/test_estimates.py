"""Test approximate queries against exact brute-force results."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from shelfwise.baskets.queries import approx_similar_products
from shelfwise.customers import queries
from shelfwise.sql_twins import get_reference_sql
from tests.support import assert_same_rows, connect_duckdb, collect_tuples


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def exact(folder):
    with connect_duckdb(folder) as connection:
        connection.sql(get_reference_sql("standing_orders")).create_view("standing")
        yield lambda statement: connection.sql(statement).fetchall()


def test_approx_distinct_buyers_within_tolerance_at_every_cube_level(
    spark, folder, exact
):
    expected = exact("""
        SELECT ['CELL', 'CATEGORY', 'PERIOD', 'TOTAL'][grouping(code, period) + 1], code, period,
            count(*), count(DISTINCT customer_id)
        FROM (
            SELECT *, upper(rtrim(category)) AS code, strftime(order_date, '%Y-%m') AS period
            FROM order_items JOIN standing USING (order_id) JOIN products USING (product_id)
        )
        WHERE period IS NOT NULL AND customer_id IS NOT NULL
        GROUP BY CUBE (code, period)
    """)
    estimates = {
        row[:4]: row[4]
        for row in collect_tuples(queries.approx_distinct_buyers(spark, folder))
    }
    assert estimates.keys() == {row[:4] for row in expected}
    assert all(
        estimates[row[:4]] == pytest.approx(row[4], rel=0.03, abs=1) for row in expected
    )


def test_order_value_quantiles_are_observed_values_within_rank_error(
    spark, folder, exact
):
    expected = exact("""
        SELECT warehouse_id, strftime(order_date, '%Y-%m'), list_sort(list(total_amount))
        FROM standing WHERE order_date IS NOT NULL AND total_amount IS NOT NULL GROUP BY ALL
    """)
    rows = collect_tuples(queries.approx_order_value_quantiles(spark, folder))
    actual = {row[:2]: row[2:] for row in rows}
    assert len(actual) == len(expected)
    for *key, values in expected:
        count, min_value, max_value, *quantiles = actual[tuple(key)]
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.001 * count + 1 for rank in ranks
            )


def test_approx_rfm_scores_match_quartiles_within_tolerance(spark, folder, exact):
    rows = collect_tuples(queries.approx_rfm_scores(spark, folder))
    expected_metrics = exact("""
        SELECT customer_id, DATE '2023-12-31' - max(order_date)::DATE, count(*),
            coalesce(sum(total_amount), 0)
        FROM standing SEMI JOIN customers USING (customer_id)
        WHERE order_date IS NOT NULL GROUP BY ALL
    """)
    assert_same_rows([row[:4] for row in rows], expected_metrics)
    tolerance = 0.001 + 1 / len(rows)
    for column, sign in ((1, -1), (2, 1), (3, 1)):
        sorted_values = sorted(sign * row[column] for row in rows)
        assert len({(row[column], row[column + 3]) for row in rows}) == len(
            set(sorted_values)
        )
        for row in rows:
            pct_rank = bisect_left(sorted_values, sign * row[column]) / len(rows)
            assert (
                int(4 * (pct_rank - tolerance))
                <= row[column + 3] - 1
                <= int(4 * (pct_rank + tolerance))
            )


def test_approx_similar_products_has_high_recall_and_no_false_positives(
    spark, folder, exact
):
    product_buyers = exact("""
        SELECT product_id, list(DISTINCT customer_id) AS buyers
        FROM order_items JOIN standing USING (order_id) SEMI JOIN products USING (product_id)
        WHERE customer_id IS NOT NULL GROUP BY ALL HAVING len(buyers) >= 5 ORDER BY product_id
    """)
    buyer_sets = [(product, set(customers)) for product, customers in product_buyers]
    scored_pairs = (
        (
            a,
            b,
            len(buyers_a),
            len(buyers_b),
            len(buyers_a & buyers_b) / len(buyers_a | buyers_b),
        )
        for (a, buyers_a), (b, buyers_b) in combinations(buyer_sets, 2)
    )
    expected = {pair for pair in scored_pairs if pair[-1] >= 0.3}
    actual = collect_tuples(approx_similar_products(spark, folder))
    assert set(actual) <= expected and len(set(actual)) == len(actual)
    assert len(actual) >= 0.95 * len(expected) > 0
