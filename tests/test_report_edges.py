"""Test edge cases in the standard reports: thresholds, boundaries, signs and ordering."""

from datetime import date, datetime, timedelta

import pytest

from shelfwise.catalog import discover_queries
from shelfwise.customers.rfm import customer_rfm
from shelfwise.inventory.dead_stock import dead_stock_alerts
from shelfwise.inventory.pareto import abc_classification
from shelfwise.inventory.valuation import stock_valuation
from shelfwise.returns.suppliers import supplier_performance
from shelfwise.sales.categories import category_performance
from shelfwise.sales.daily import daily_business_kpis, daily_sales_trends
from shelfwise.sales.monthly import monthly_sales_growth
from shelfwise.sales.profitability import product_profitability
from shelfwise.schema import CUSTOMERS, LEDGER, ORDERS, PRODUCTS, SUPPLIERS, WAREHOUSES
from tests.support import assert_rows, collect_tuples

NOON = datetime(2023, 12, 31, 12)


@pytest.fixture
def products(make):
    return make(
        PRODUCTS,
        """
        product_id,product_name,category,supplier_id,unit_cost,unit_price
        1,Pen,Office,1,4.00,10.00
        2,Ink,Office,2,4.00,10.00
        3,Pad,Office,2,4.00,10.00
        4,Clip,Office,2,4.00,10.00
        5,Gift,Office,2,4.00,0.00
        """,
    )


@pytest.fixture
def warehouses(make):
    return make(WAREHOUSES, "warehouse_id,location_name\n1,North\n2,North")


def movement(
    product_id, quantity_change, transaction_type="SALE", time=NOON, warehouse_id=1
):
    return {
        "product_id": product_id,
        "quantity_change": quantity_change,
        "transaction_type": transaction_type,
        "transaction_date": time,
        "warehouse_id": warehouse_id,
    }


def test_valuation_groups_by_location_name_with_inclusive_cutoff(
    make, products, warehouses
):
    ledger_df = make(
        LEDGER,
        [
            movement(1, 3, "RESTOCK"),
            movement(1, 4, "RESTOCK", warehouse_id=2),
            movement(1, 50, "RESTOCK", NOON + timedelta(microseconds=1)),
        ],
    )
    result_df = stock_valuation(ledger_df, products, warehouses, NOON)
    assert_rows(
        result_df, "location_name,historical_quantity,historical_value\nNorth,7,28.00"
    )


def test_valuation_defaults_to_current_time(make, products, warehouses):
    future_time = datetime.now() + timedelta(days=2)
    ledger_df = make(
        LEDGER, [movement(1, 3, "RESTOCK"), movement(1, 5, "RESTOCK", future_time)]
    )
    assert_rows(
        stock_valuation(ledger_df, products, warehouses), "historical_quantity\n3"
    )


def test_product_sold_exactly_ninety_days_ago_is_not_dead_stock(
    make, products, warehouses
):
    cutoff = NOON - timedelta(days=90)
    restocks = [movement(product_id, 9, "RESTOCK") for product_id in (1, 2)]
    sales = [
        movement(1, -1, time=cutoff),
        movement(2, -1, time=cutoff - timedelta(seconds=1)),
    ]
    alerts_df = dead_stock_alerts(
        make(LEDGER, restocks + sales), products, warehouses, NOON
    )
    assert_rows(alerts_df, "product_name\nInk")


def test_unit_thresholds_are_exclusive(make, products):
    suppliers_df = make(SUPPLIERS, "supplier_id,supplier_name\n1,Acme\n2,Bolt")
    ledger_df = make(
        LEDGER, [movement(1, -50), movement(2, -10), movement(3, -30), movement(5, -11)]
    )
    assert_rows(
        supplier_performance(suppliers_df, products, ledger_df),
        "supplier_name,total_units_sold,return_rate_percent\nBolt,51,0.00",
    )
    assert_rows(
        product_profitability(ledger_df, products),
        "product_name,margin_percent\nPen,60.00\nPad,60.00\nGift,",
    )


def test_wrong_sign_sale_handling_differs_by_report(make, products):
    ledger_df = make(LEDGER, [movement(1, -20), movement(1, 5)])
    category_df = category_performance(
        ledger_df, products, "office ", "2023-01-01", "2024-01-01"
    )
    assert_rows(
        product_profitability(ledger_df, products),
        "units_sold,total_revenue\n15,250.00",
    )
    assert_rows(abc_classification(ledger_df, products), "revenue,abc_class\n150.00,C")
    assert_rows(category_df, "total_units_sold,total_revenue\n25,250.00")


def test_sale_with_null_product_has_units_but_no_revenue(make, products):
    ledger_df = make(LEDGER, [movement(None, -4)])
    assert_rows(daily_sales_trends(ledger_df), "daily_qty\n4")
    assert daily_business_kpis(ledger_df, products).isEmpty()


def test_extreme_quantities_and_rates_do_not_overflow(make, products):
    min_int_df = make(LEDGER, [movement(1, -(2**31))] * 2)
    assert_rows(daily_business_kpis(min_int_df, products), "revenue\n42949672960.00")
    returns_df = make(LEDGER, [movement(1, -1), movement(1, 10, "RETURN")])
    assert_rows(
        daily_business_kpis(returns_df, products), "return_rate_percent\n1000.00"
    )


def test_tied_products_get_same_abc_class(make, products):
    ledger_df = make(
        LEDGER, [movement(1, -5), movement(2, -2), movement(3, -2), movement(4, -1)]
    )
    assert_rows(
        abc_classification(ledger_df, products),
        "cumulative_share,abc_class\n50.00,A\n90.00,B\n90.00,B\n100.00,C",
    )


def test_zero_total_revenue_gives_null_shares(make, products):
    ledger_df = make(LEDGER, [movement(1, -5), movement(2, 5)])
    assert_rows(
        abc_classification(ledger_df, products), "share_percent,abc_class\n,C\n,C"
    )


def test_growth_from_zero_has_trend_but_null_percentage(make, products):
    ledger_df = make(
        LEDGER, [movement(5, -1, time=datetime(2023, 1, 5)), movement(1, -1)]
    )
    assert_rows(
        monthly_sales_growth(ledger_df, products),
        "period,mom_growth_percent,trend\n2023-01,,STABLE\n2023-12,,GROWTH",
    )


@pytest.mark.parametrize(
    "arguments",
    [
        (None, date(2023, 1, 1), date(2024, 1, 1)),
        ("Office", None, date(2024, 1, 1)),
        ("Office", date(2023, 1, 1), None),
        ("Office", date(2024, 1, 1), date(2023, 1, 1)),
        ("Office", date(2023, 1, 1), date(2023, 12, 31)),
    ],
)
def test_category_report_is_empty_for_null_arguments_or_unmatched_range(
    make, products, arguments
):
    assert category_performance(
        make(LEDGER, [movement(1, -1)]), products, *arguments
    ).isEmpty()


def test_lost_segment_overrides_loyal_and_requires_an_order_date(make):
    customers_df = make(
        CUSTOMERS, "customer_id,first_name\n1,Ash\n2,Blair\n3,Casey\n4,Drew"
    )
    orders_df = make(
        ORDERS,
        """
        customer_id,order_date,status
        1,2020-01-01,SHIPPED
        1,2020-01-02,SHIPPED
        2,2023-01-01,SHIPPED
        3,2023-01-02,SHIPPED
        4,,SHIPPED
        """,
    )
    assert_rows(
        customer_rfm(customers_df, orders_df, NOON),
        "first_name,customer_segment\nAsh,LOST\nBlair,STANDARD\nCasey,STANDARD\nDrew,STANDARD",
    )


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("customers_by_spend", "monetary_total"),
        ("dead_stock_by_value", "frozen_cash_value"),
        ("category_performance", "total_revenue"),
        ("top_basket_pairs", "frequency"),
    ],
)
def test_ranked_reports_sort_descending_with_nulls_last(
    spark, sample_dir, name, column
):
    values = [
        row[column] for row in discover_queries()[name](spark, sample_dir).collect()
    ]
    sorted_non_null = sorted(
        (value for value in values if value is not None), reverse=True
    )
    assert sorted_non_null and values[: len(sorted_non_null)] == sorted_non_null


def test_top_pairs_break_ties_by_name(spark, awkward_dir):
    pairs = collect_tuples(discover_queries()["top_basket_pairs"](spark, awkward_dir))
    sort_keys = [
        (-count, *((name is not None, name) for name in names))
        for *names, count in pairs
    ]
    assert sort_keys == sorted(sort_keys)
