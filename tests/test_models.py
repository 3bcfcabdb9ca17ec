"""Test that models outperform their baselines on held-out data without leaking future data."""

from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from shelfwise import schema
from shelfwise.catalog import discover_queries
from shelfwise.customers import recommendations
from shelfwise.customers.clustering import cluster_customers
from shelfwise.inventory.clearance import clearance_markdown_plan
from shelfwise.inventory.markdowns import fit_markdown_response
from shelfwise.sql_twins import get_reference_sql
from tests.support import (
    assert_rows,
    assert_same_rows,
    generate_edge_case_tables,
    connect_duckdb,
    collect_tuples,
    write_tables,
)

QUERIES = discover_queries()


def run(spark, name, folder):
    return QUERIES[name](spark, str(folder)).toArrow().to_pandas()


def area_under_curve(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


@pytest.mark.parametrize(
    ("name", "outcome", "least_area", "most_bias"),
    [
        ("predict_lost_customers", "stayed_away", 0.8, 0.05),
        ("predict_order_returns", "was_returned", 0.7, 0.02),
    ],
)
def test_classifiers_meet_auc_and_calibration_thresholds(
    spark, sample_dir, name, outcome, least_area, most_bias
):
    predictions = run(spark, name, sample_dir)
    assert area_under_curve(predictions[outcome], predictions.probability) >= least_area
    assert predictions.probability.mean() == pytest.approx(
        predictions[outcome].mean(), abs=most_bias
    )


@pytest.mark.parametrize(
    ("name", "facts"),
    [
        ("predict_lost_customers", "customers_at_cutoff"),
        ("predict_order_returns", "orders_to_score"),
        ("forecast_category_demand", "forecast_actuals"),
    ],
)
def test_scored_rows_match_reference_sql_on_edge_case_data(
    spark, awkward_dir, name, facts
):
    rows = collect_tuples(QUERIES[name](spark, awkward_dir))
    assert_same_rows(
        [row[:-1] for row in rows],
        connect_duckdb(awkward_dir).sql(get_reference_sql(facts)).fetchall(),
    )
    assert all(0 <= row[-1] < float("inf") for row in rows)


@pytest.mark.parametrize(
    ("name", "table", "time", "cutoff", "change", "revealed"),
    [
        (
            "predict_lost_customers",
            schema.ORDERS,
            "order_date",
            datetime(2023, 10, 2, 12, 0, 0, 1),
            {"status": "CANCELLED"},
            "stayed_away",
        ),
        (
            "predict_order_returns",
            schema.ORDERS,
            "order_date",
            datetime(2023, 10, 1),
            {"status": "RETURNED"},
            "was_returned",
        ),
        (
            "forecast_category_demand",
            schema.LEDGER,
            "transaction_date",
            datetime(2023, 11, 1),
            {"quantity_change": -999},
            "actual_units",
        ),
    ],
)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, name, table, time, cutoff, change, revealed
):
    contents = generate_edge_case_tables(seed=1)
    for row in contents[table]:
        if row[time] is not None and row[time] >= cutoff:
            row.update(change)
    folders = awkward_dir, write_tables(tmp_path, contents)
    before, after = (
        {
            row[:-1]: row[-1]
            for row in collect_tuples(QUERIES[name](spark, folder).drop(revealed))
        }
        for folder in folders
    )
    assert before and {key: after[key] for key in before} == pytest.approx(before)


def test_forecast_outperforms_recent_mean_baseline(spark, data_root):
    forecast = run(spark, "forecast_category_demand", data_root / "sf0.1")
    errors = (
        forecast[["forecast_units", "baseline_units"]]
        .sub(forecast.actual_units, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_units < 0.9 * errors.baseline_units


def test_clustering_converges_with_low_inertia(spark, sample_dir):
    assignments = run(spark, "cluster_customers", sample_dir)
    features = np.log1p(assignments.iloc[:, 1:4].astype(float).clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(assignments.cluster_id).mean()
    sq_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (
        sq_distances[assignments.index, assignments.cluster_id].sum()
        < 0.4 * (features.values**2).sum()
    )
    assert (sq_distances.argmin(axis=1) == assignments.cluster_id).mean() > 0.95


@pytest.mark.parametrize("distinct", [1, 4])
def test_duplicate_feature_vectors_produce_no_empty_clusters(make, distinct):
    days = [1] * 300 + list(range(1, distinct + 1))
    orders = [
        {
            "customer_id": customer_id,
            "order_date": datetime(2023, 1, day),
            "status": "SHIPPED",
        }
        for customer_id, day in enumerate(days)
    ]
    customers_df = make(schema.CUSTOMERS, orders)
    clustered_df = cluster_customers(
        customers_df, make(schema.ORDERS, orders), "2023-12-31"
    )
    cluster_recency_pairs = collect_tuples(
        clustered_df.select("cluster_id", "recency_days").distinct()
    )
    assert sorted(cluster_id for cluster_id, _ in cluster_recency_pairs) == list(
        range(distinct)
    )


def purchases(folder, operator):
    query = f"""
        SELECT DISTINCT customer_id, product_id, upper(rtrim(category))
        FROM ({get_reference_sql("standing_orders")}) JOIN order_items USING (order_id)
        JOIN products USING (product_id) SEMI JOIN customers USING (customer_id)
        WHERE order_date {operator} TIMESTAMP '2023-10-01'
    """
    return connect_duckdb(folder).sql(query).fetchall()


@pytest.mark.parametrize("page_size", [4, recommendations.PAGE_SIZE])
def test_recommendations_match_brute_force_scoring(
    spark, awkward_dir, monkeypatch, page_size
):
    monkeypatch.setattr(recommendations, "PAGE_SIZE", page_size)
    train = purchases(awkward_dir, "<")
    buyer_counts = Counter((product, category) for _, product, category in train)
    category_counts = Counter(category for _, _, category in train)
    customer_category_counts = Counter(
        (customer, category) for customer, _, category in train
    )
    prior = recommendations.PRIOR_PURCHASES / len(train)

    scores, expected = {}, []
    for customer in {customer for customer, _, _ in train}:
        scores[customer] = {
            product: count
            * (
                customer_category_counts[customer, category] / category_counts[category]
                + prior
            )
            for (product, category), count in buyer_counts.items()
            if (customer, product, category) not in train
        }
        top_scores = sorted(scores[customer].values(), reverse=True)[:10]
        expected += [
            (customer, rank, score) for rank, score in enumerate(top_scores, 1)
        ]

    actual = collect_tuples(QUERIES["recommend_products"](spark, awkward_dir))
    assert_same_rows(
        [(customer, rank, score) for customer, rank, _, score in actual], expected
    )
    assert all(
        score == pytest.approx(scores[customer][product])
        for customer, _, product, score in actual
    )
    assert len({(customer, product) for customer, _, product, _ in actual}) == len(
        actual
    )


def test_recommendations_outperform_popularity_baseline(spark, sample_dir):
    train, holdout = (
        {row[:2] for row in purchases(sample_dir, operator)} for operator in ("<", ">=")
    )
    popular_products = [
        product for product, _ in Counter(product for _, product in train).most_common()
    ]
    purchases_by_customer = defaultdict(set)
    for customer, product in train:
        purchases_by_customer[customer].add(product)
    baseline = {
        (customer, product)
        for customer, purchased in purchases_by_customer.items()
        for product in [
            product for product in popular_products if product not in purchased
        ][:10]
    }
    result = run(spark, "recommend_products", sample_dir)
    recommended = set(zip(result.customer_id, result.product_id))
    assert len(recommended) == len(baseline)
    assert len(recommended & holdout) > 1.2 * len(baseline & holdout)


def test_markdown_is_proposed_only_when_it_increases_revenue(spark, make):
    products_df = make(
        schema.PRODUCTS,
        """
        product_id,category,unit_price
        1,Toys,10.00
        2,Toys,10.00
        3,Tools,10.00
        4,Toys,
        5,Unseen,10.00
        """,
    )
    ledger_df = make(
        schema.LEDGER,
        "warehouse_id,product_id,quantity_change\n1,1,4\n1,2,1\n1,3,50\n1,4,5\n1,5,50",
    )
    elasticities = [("TOYS", 100, -2.0), ("TOOLS", 100, -0.5)]
    plan_df = clearance_markdown_plan(
        ledger_df,
        products_df,
        make(schema.WAREHOUSES, "warehouse_id\n1"),
        spark.createDataFrame(elasticities, ["category", "line_count", "elasticity"]),
    )
    assert_rows(
        plan_df,
        """
        product_id,elasticity,markdown_percent,clearance_price,expected_cash,cash_without_markdown
        1,-2.0,50,5.00,20.00,10.00
        2,-2.0,0,10.00,10.00,10.00
        3,-0.5,0,10.00,10.00,10.00
        4,-2.0,,,,
        5,-1.25,70,3.00,13.51,10.00
        """,
    )


def test_clearance_plan_uses_markdown_history_when_available(spark, make):
    products_df = make(
        schema.PRODUCTS, "product_id,category,unit_price\n1,Toys,10\n2,Tools,10\n3,,10"
    )
    history_df = make(
        schema.MARKDOWN_HISTORY,
        """
        markdown_id,product_id,started_at,markdown_percent,units_offered,units_sold
        1,1,,0,150,30
        2,1,,48,150,130
        3,1,,48,150,130
        4,2,,0,150,30
        5,2,2023-10-02,50,150,20
        6,2,2023-10-03,50,900,900
        7,2,,50,5,6
        8,2,,100,9,9
        """,
    )
    plan_df = clearance_markdown_plan(
        make(
            schema.LEDGER,
            "warehouse_id,product_id,quantity_change\n1,1,40\n1,2,40\n1,3,40",
        ),
        products_df,
        make(schema.WAREHOUSES, "warehouse_id\n1"),
        spark.createDataFrame(
            [], "category string, line_count long, elasticity double"
        ),
        response=fit_markdown_response(history_df, products_df, "2023-12-31"),
    )
    assert_rows(
        plan_df,
        """
        product_id,markdown_percent,expected_units,expected_cash,cash_without_markdown,basis
        1,50,31,155,80,PAST_MARKDOWNS
        2,0,8,80,80,PAST_MARKDOWNS
        3,50,20,100,80,PAST_MARKDOWNS
        """,
    )


def test_clearance_plan_outperforms_uniform_markdowns_on_holdout(spark, sample_dir):
    plan_df = QUERIES["clearance_markdown_plan"](spark, sample_dir, "2023-03-01")
    with connect_duckdb(sample_dir) as connection:
        connection.register("plan", plan_df.toArrow())
        connection.sql(f"""
            SELECT upper(rtrim(category)) AS category, markdown_percent,
                count(*) OVER (PARTITION BY upper(rtrim(category))) AS category_lots,
                units_sold / units_offered * (1 - markdown_percent / 100) AS takings
            FROM '{sample_dir}/markdown_history.parquet' JOIN products USING (product_id)
            WHERE started_at > '2022-12-01' AND units_offered > 0
                AND units_sold BETWEEN 0 AND units_offered
        """).create_view("lots")
        best_uniform_recovery, plan_recovery = connection.sql("""
            WITH steps AS (
                SELECT avg(takings) AS mean FROM lots GROUP BY markdown_percent HAVING count(*) > 50
            ), chosen AS (
                SELECT avg(takings) AS mean, any_value(category_lots) AS weight
                FROM lots NATURAL JOIN (
                    SELECT category, mode(markdown_percent) AS markdown_percent FROM plan GROUP BY 1
                )
                GROUP BY category
            )
            SELECT (SELECT max(mean) FROM steps), sum(mean * weight) / sum(weight) FROM chosen
        """).fetchall()[0]
    assert plan_recovery > 1.05 * best_uniform_recovery


def test_clearance_plan_covers_all_dead_stock(spark, awkward_dir):
    key_columns = ["warehouse_id", "product_id", "stock_quantity"]
    plan_df = QUERIES["clearance_markdown_plan"](spark, awkward_dir)
    dead_stock = (
        connect_duckdb(awkward_dir)
        .sql(get_reference_sql("dead_stock_transfers"))
        .select(*key_columns)
        .fetchall()
    )
    assert_same_rows(collect_tuples(plan_df.select(*key_columns)), dead_stock)
    assert plan_df.where("expected_cash < cash_without_markdown").isEmpty()
    assert plan_df.where("expected_units > stock_quantity").isEmpty()
