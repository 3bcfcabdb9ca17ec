"""Query tests on small edge-case inputs with manually computed expected results."""

import math
from datetime import date, timedelta

import pytest

from shelfwise.catalog import discover_queries
from tests.support import INPUTS, assert_column_types, assert_rows, write_tables

MOVEMENTS_HEADER = (
    "warehouse_id,product_id,quantity_change,transaction_type,transaction_date"
)
ORDER_LINES_HEADER = "order_id,product_id,quantity,final_price"
ORDERS_HEADER = "order_id,customer_id,order_date,total_amount,status"
MASTER_DATA = {
    "warehouses": "warehouse_id,location_name\n1,North\n2,South",
    "products": """
        product_id,product_name,category,brand_id,supplier_id,unit_price,unit_cost,is_active
        1,Pen,Office,1,1,10,4,true
        2,Ink,office ,9,2,20,15,true
        3,Cup,,,,5,,false
    """,
}


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on tables passed by name, generating IDs from 1 if the key column is omitted."""

    def ensure_primary_key(table, csv_text):
        header, *lines = (line.strip() for line in csv_text.strip().splitlines())
        if table.key in header.split(","):
            return csv_text
        rows = (f"{row_id},{line}" for row_id, line in enumerate(lines, 1))
        return "\n".join([f"{table.key},{header}", *rows])

    def run_query(name, *args, **tables):
        csv_by_table = MASTER_DATA | tables
        contents = {
            t: ensure_primary_key(t, csv_by_table[t.name])
            for t in INPUTS
            if t.name in csv_by_table
        }
        result_df = discover_queries()[name](
            spark, write_tables(tmp_path, contents), *args
        )
        assert_column_types(result_df, name)
        return result_df

    return run_query


def test_warehouse_daily_kpis(run):
    ledger = f"""{MOVEMENTS_HEADER}
        1,1,-7,SALE,2021-12-31 23:59
        1,1,-2,sale ,2022-01-01
        1,3,1,SALE,2022-01-03
        1,1,-1,RETURN,2022-01-03
        1,9,-5,SALE,2022-01-03"""
    result_df = run("warehouse_daily_kpis", inventory_ledger=ledger)
    assert result_df.count() == 2 * 730
    assert_rows(
        result_df.filter(
            "warehouse_id = 1 AND datediff(report_date, '2022-01-01') IN (0, 2, 6, 7)"
        ),
        """report_date,sold_items,returned_items,revenue,cogs,gross_profit,moving_avg_rev_7d
        2022-01-01,2,0,20,8,12,20
        2022-01-03,1,-1,5,0,5,8.33
        2022-01-07,0,0,0,0,0,3.57
        2022-01-08,0,0,0,0,0,0.71""",
    )


def test_product_sales_anomalies(run):
    ledger = f"""{MOVEMENTS_HEADER}
        1,1,-14,SALE,2022-01-01
        1,1,-6,SALE,2022-01-08
        1,2,-14,SALE,2022-01-01
        1,2,-7,SALE,2022-01-08
        1,8,-35,SALE,2022-01-02
        1,8,-2,SALE,2022-01-09
        1,9,-34,SALE,2022-01-02
        1,9,-4,SALE,2023-06-01
        1,9,-5,SALE,2023-12-31 23:59"""
    assert_rows(
        run("product_sales_anomalies", inventory_ledger=ledger),
        """product_id,sale_date,daily_qty,prior_7d_qty,anomaly
        2,2022-01-08,7,14,SPIKE
        8,2022-01-08,0,35,DROP
        9,2023-12-31,5,0,SPIKE""",
    )


def test_category_monthly_growth(run):
    ledger = f"""{MOVEMENTS_HEADER}
        1,1,-3,SALE,2022-01-31 23:59
        1,2,-2,SALE,2022-02-01
        1,1,0,SALE,2022-12-15
        1,1,-1,SALE,2023-01-15
        1,3,-1,SALE,2022-02-15
        1,1,-9,SALE,"""
    assert_rows(
        run("category_monthly_growth", inventory_ledger=ledger),
        """category,period,revenue,mom_growth_percent,yoy_growth_percent
        OFFICE,2022-01,30,,
        OFFICE,2022-02,40,33.33,
        OFFICE,2022-12,0,,
        OFFICE,2023-01,10,,-66.67
        ,2022-02,5,,""",
    )


def test_brand_profit_rollup(run):
    ledger = f"{MOVEMENTS_HEADER}\n1,1,-2,SALE,\n1,1,2,SALE,\n1,2,-1,SALE,\n1,3,-9,SALE,\n1,2,5,RETURN,"
    assert_rows(
        run("brand_profit_rollup", inventory_ledger=ledger, brands="brand_name\nAcme"),
        """rollup_level,category,brand_id,brand_name,units_sold,revenue,profit,margin_percent
        BRAND,OFFICE,1,Acme,4,40,24,60
        BRAND,OFFICE,9,,1,20,5,25
        CATEGORY,OFFICE,,,5,60,29,48.33
        TOTAL,,,,5,60,29,48.33""",
    )


def test_realized_margin(run):
    lines = f"{ORDER_LINES_HEADER}\n1,1,2,4\n1,1,1,3.99\n1,1,0,9\n1,1,1,\n2,1,5,9\n7,1,5,9\n1,2,1,0\n1,3,1,5"
    assert_rows(
        run(
            "realized_margin",
            order_items=lines,
            store_orders="status\nRETURNED\ncancelled",
        ),
        "product_id,units_sold,list_revenue,paid_revenue,profit,discount_percent,margin_percent,"
        """lines_below_cost
        1,3,30,11.99,-0.01,60.03,-0.08,1
        2,1,20,0,-15,100,,1""",
    )


def test_price_elasticity(run):
    price_observations = (
        ["1,1,2,10", "1,1,8,5"] * 15 + ["1,1,0,5"] + ["1,3,1,5"] * 28 + ["1,3,4,2"]
    )
    lines = "\n".join([ORDER_LINES_HEADER, *price_observations])
    assert_rows(
        run("price_elasticity", order_items=lines, store_orders="status\nNEW"),
        f"category,line_count,elasticity,intercept\nOFFICE,30,-2,{math.log(2)}\n,29,,",
    )


def test_month_end_stock_valuation(run):
    ledger = f"""{MOVEMENTS_HEADER}
        1,1,5,RESTOCK,2019-01-01
        1,1,-5,SALE,2022-03-01
        1,2,-1,SALE,2022-01-05
        1,3,2,RESTOCK,2022-02-28 23:59:59
        1,3,-2,DAMAGE,2022-04-30
        2,1,9,RESTOCK,"""
    assert_rows(
        run("month_end_stock_valuation", inventory_ledger=ledger),
        """month_end,warehouse_id,products_in_stock,stock_quantity,stock_value
        2022-01-31,1,1,5,20
        2022-02-28,1,2,7,20
        2022-03-31,1,1,2,""",
    )


def test_inventory_turnover(run):
    ledger = f"""{MOVEMENTS_HEADER}
        1,1,74,RESTOCK,2022-06-01
        1,1,-1,SALE,2022-12-31
        1,1,-73,SALE,2023-01-11
        1,2,-2,SALE,2023-01-01
        2,1,-1,SALE,2023-12-31 23:00
        2,1,50,RESTOCK,2024-01-01
        1,3,5,RESTOCK,2023-01-01"""
    assert_rows(
        run("inventory_turnover", inventory_ledger=ledger),
        "warehouse_id,category,cogs,avg_stock_value,turnover\n1,OFFICE,322,8,40.25\n2,OFFICE,4,0,",
    )


def test_stock_aging(run):
    ledger = f"""{MOVEMENTS_HEADER}
        1,1,50,RESTOCK,2022-01-01
        1,1,40,RESTOCK,2023-07-03
        1,1,16,RESTOCK,2023-07-04
        1,1,8,RESTOCK,2023-10-01
        1,1,4,RESTOCK,2023-10-02
        1,1,2,RETURN,2023-11-30
        1,1,1,RESTOCK,2023-12-01
        1,1,-58,SALE,2023-12-31 12:00
        1,1,99,RESTOCK,2023-12-31 12:01
        2,1,0,RESTOCK,2023-01-01"""
    assert_rows(
        run("stock_aging", inventory_ledger=ledger),
        """stock_quantity,units_0_30,units_31_90,units_91_180,units_over_180,oldest_days,aged_value
        63,1,6,24,32,181,224""",
    )


def test_reorder_alerts(run):
    ledger = f"""{MOVEMENTS_HEADER}
        1,1,16,RESTOCK,2023-01-01
        1,1,-5,SALE,2023-10-02 11:59
        1,1,-10,SALE,2023-10-02 12:00
        2,1,10,RESTOCK,2023-01-01
        2,1,-9,SALE,2023-12-01
        1,2,-50,SALE,2023-12-01"""
    assert_rows(
        run(
            "reorder_alerts", inventory_ledger=ledger, suppliers="lead_time_days\n10\n0"
        ),
        """warehouse_id,product_id,supplier_id,on_hand,sold_90d,lead_time_demand,shortfall
        1,1,1,1,10,2,1""",
    )


def test_class_a_products(run):
    ledger = f"{MOVEMENTS_HEADER}\n1,1,-8,SALE,\n1,2,-4,SALE,\n1,3,-8,SALE,"
    assert_rows(
        run("class_a_products", inventory_ledger=ledger),
        """product_name,revenue,share_percent,cumulative_share,abc_class
        Pen,80,40,80,A
        Ink,80,40,80,A""",
    )


def test_abc_by_warehouse(run):
    ledger = f"""{MOVEMENTS_HEADER}
        1,2,-8,SALE,
        1,1,-3,SALE,
        1,3,-2,SALE,
        2,1,-2,SALE,
        2,2,1,SALE,
        7,1,-1,SALE,"""
    assert_rows(
        run("abc_by_warehouse", inventory_ledger=ledger),
        """warehouse_id,product_id,revenue,cumulative_share,abc_class
        1,2,160,80,A
        1,1,30,95,B
        1,3,10,100,C
        2,1,20,,C
        2,2,-20,,C""",
    )


def test_dead_stock_by_abc_class(run):
    ledger = f"""{MOVEMENTS_HEADER}
        1,1,10,RESTOCK,
        1,1,-8,SALE,2023-10-02 11:59
        1,2,10,RESTOCK,
        1,2,-1,SALE,2023-10-02 12:00
        2,2,3,RESTOCK,
        2,3,4,RESTOCK,"""
    assert_rows(
        run("dead_stock_by_abc_class", inventory_ledger=ledger),
        """location_name,abc_class,alert_count,stock_quantity,frozen_cash_value
        North,A,1,2,8
        South,C,1,3,45
        South,UNSOLD,1,4,""",
    )


def test_rfm_segment_migration(run):
    orders = f"""{ORDERS_HEADER}
        1,1,2023-01-01,10,NEW
        2,2,2023-02-01,20,NEW
        3,3,2023-03-01,,NEW
        4,4,2023-06-30 12:00,40,NEW
        5,1,2023-12-31 12:00,90,NEW
        6,5,2023-06-30 12:01,5,NEW
        7,2,2023-12-31 12:01,999,NEW
        8,2,2023-12-01,999,CANCELLED"""
    customers = "customer_id\n1\n2\n3\n4\n5"
    assert_rows(
        run("rfm_segment_migration", store_orders=orders, customers=customers),
        """from_segment,to_segment,customer_count,spend_change
        LOST,CHAMPION,1,90
        STANDARD,LOST,2,0
        CHAMPION,STANDARD,1,0
        NEW,STANDARD,1,5""",
    )


def test_segment_category_spend(run):
    orders = f"{ORDERS_HEADER}\n1,1,2023-01-01,,NEW\n2,1,2023-01-02,,NEW\n3,2,2023-05-01,,NEW\n4,2,,,"
    lines = f"{ORDER_LINES_HEADER}\n1,1,1,10\n1,2,2,5\n2,1,3,\n2,3,2,5\n3,1,1,7\n3,1,-1,7\n4,1,9,9"
    tables = {
        "store_orders": orders,
        "order_items": lines,
        "customers": "customer_id\n1\n2",
    }
    assert_rows(
        run("segment_category_spend", **tables),
        """customer_segment,category,buyer_count,order_count,units,spend,share_percent
        LOST,OFFICE,1,2,6,20,66.67
        LOST,,1,1,2,10,33.33
        STANDARD,OFFICE,1,1,0,0,""",
    )


def test_customer_cohort_retention(run):
    customers = "customer_id,join_date\n1,2022-12-31\n2,2022-12-01\n3,2022-12-15\n4,"
    orders = f"""{ORDERS_HEADER}
        1,1,2022-12-02,5,NEW
        2,1,2022-12-31,6,NEW
        3,1,2023-01-01,,NEW
        4,2,2023-01-31,,RETURNED
        5,2,2022-11-30,9,NEW
        6,3,2023-01-05,9,cancelled
        7,4,2023-01-05,9,NEW"""
    assert_rows(
        run("customer_cohort_retention", customers=customers, store_orders=orders),
        """cohort,months_since_join,cohort_size,active_customers,retention_percent,spend
        2022-12,0,3,1,33.33,11
        2022-12,1,3,2,66.67,""",
    )


def test_approx_top_basket_pairs(run):
    lines = "order_id,product_id\n1,1\n1,1\n1,2\n1,2\n1,2\n2,2\n2,1\n2,3\n2,9\n,1\n,3"
    assert_rows(
        run("approx_top_basket_pairs", order_items=lines),
        "product_a,product_b,estimated_frequency\n1,2,7\n1,3,1\n2,3,1",
    )


def test_supplier_scorecard(run):
    ledger = f"{MOVEMENTS_HEADER}\n1,1,-6,SALE,\n1,2,2,SALE,\n1,2,2,RETURN,\n1,3,-5,SALE,\n1,3,5,RETURN,"
    assert_rows(
        run(
            "supplier_scorecard",
            inventory_ledger=ledger,
            suppliers="supplier_id\n1\n2\n3",
        ),
        """supplier_id,product_count,units_sold,units_returned,net_profit,expected_returns
        1,1,6,0,36,1.5
        2,1,2,2,0,0.5
        3,0,0,0,0,0""",
    )


def test_return_lag_by_category(run):
    return_rows = [
        f"1,1,1,RETURN,2023-03-{day:02d},1" for day in (1, *range(3, 12), 31)
    ]
    excluded_rows = [
        "1,1,1,RETURN,,1",
        "1,1,1,RETURN,2023-03-05,2",
        "1,1,1,SALE,2023-03-05,1",
    ]
    ledger = "\n".join(
        [f"{MOVEMENTS_HEADER},reference_id", *return_rows, *excluded_rows]
    )
    orders = "order_id,order_date\n1,2023-03-02 23:59\n2,"
    assert_rows(
        run("return_lag_by_category", inventory_ledger=ledger, store_orders=orders),
        """return_count,units_returned,avg_lag_days,median_lag_days,p90_lag_days,max_lag_days
        11,11,6.64,5,9,29""",
    )


def test_reconcile_order_totals(run):
    lines = f"{ORDER_LINES_HEADER}\n1,1,1,5\n1,1,1,5\n3,1,1,5\n4,1,1,5\n4,1,,5\n5,1,3,3.33\n9,1,1,1"
    orders = "order_id,total_amount\n1,10\n2,\n3,\n4,5\n5,10"
    assert_rows(
        run("reconcile_order_totals", order_items=lines, store_orders=orders),
        """order_id,total_amount,line_count,lines_amount,difference,problem
        2,,0,0,,NO_LINES
        3,,1,5,,NO_TOTAL
        4,5,2,5,0,INCOMPLETE_LINES
        5,10,1,9.99,0.01,MISMATCH""",
    )


def test_reconcile_orders_with_ledger(run):
    ledger = f"""{MOVEMENTS_HEADER},reference_id
        1,1,-2,SALE,,1
        1,1,2,RETURN,,1
        1,2,-1,SALE,,1
        1,9,1,RETURN,,1
        1,1,-1,SALE,,2
        1,3,8,RESTOCK,,1
        1,1,-1,SALE,,7"""
    lines = f"{ORDER_LINES_HEADER}\n1,1,2,\n1,2,3,\n2,1,1,\n2,2,1,"
    tables = {"order_items": lines, "store_orders": "order_id,status\n1,\n2,cancelled"}
    assert_rows(
        run("reconcile_orders_with_ledger", inventory_ledger=ledger, **tables),
        """order_id,product_id,ordered_units,sold_units,returned_units,problem
        1,2,3,1,0,UNDER_BOOKED
        1,9,0,0,1,OVER_RETURNED
        2,1,0,1,0,OVER_BOOKED""",
    )


def test_check_primary_keys(run):
    tables = {
        "inventory_ledger": "ledger_id\n1\n2",
        "ledger_feed": "feed_id,ledger_id\n1,1\n2,3\n2,3\n3,4\n4,4",
        "order_item_feed": "feed_id,order_item_id\n1,\n1,",
    }
    assert_rows(
        run("check_primary_keys", **tables),
        """table_name,key_value,row_count
        inventory_ledger,1,2
        inventory_ledger,4,2
        order_items,,1""",
    )


def test_check_foreign_keys(run):
    tables = {
        "brands": "brand_id\n1",
        "suppliers": "supplier_id\n1\n2",
        "store_orders": "customer_id,warehouse_id\n,77",
        "inventory_ledger": "warehouse_id,product_id,reference_id\n7,8,9\n1,2,9",
    }
    assert_rows(
        run("check_foreign_keys", **tables),
        """table_name,column_name,row_id,missing_id
        products,brand_id,2,9
        inventory_ledger,warehouse_id,1,7
        inventory_ledger,product_id,1,8""",
    )


def test_check_product_prices(run):
    products = "unit_cost,unit_price\n0,0\n9,1\n,-0.01\n-1,-1\n,"
    assert_rows(
        run("check_product_prices", products=products),
        "product_id,unit_cost,unit_price\n3,,-0.01\n4,-1,-1",
    )


def test_check_column_bounds(run):
    feed = f"""feed_id,sku,weight_kg,unit_price
        1,{"é" * 30}  ,999.994,-5
        2,{"é" * 31},999.995,1e3
        2,{"é" * 31},999.995,1e3"""
    assert_rows(
        run(
            "check_column_bounds", product_feed=feed, store_orders=f"status\n{'x' * 21}"
        ),
        """table_name,column_name,row_id,problem
        product_feed,sku,2,TOO_LONG
        product_feed,weight_kg,2,OUT_OF_RANGE
        product_feed,unit_price,2,NOT_A_NUMBER
        store_orders,status,1,TOO_LONG""",
    )


def test_shrinkage_by_warehouse(run):
    ledger = f"""{MOVEMENTS_HEADER}
        1,1,-3,DAMAGE,2023-01-01
        1,1,1,adjustment,2023-01-31 23:59
        1,2,-2,SALE,2023-01-10
        1,2,-1,ADJUSTMENT,2023-02-01
        1,1,-9,DAMAGE,"""
    assert_rows(
        run("shrinkage_by_warehouse", inventory_ledger=ledger),
        """period,damage_cost,recount_cost,cogs,shrinkage_percent
        2023-01,12,-4,30,26.67
        2023-02,0,15,0,""",
    )


def test_xyz_classification(run):
    def make_weekly_sales(product_id, weekly_units):
        days = (f"{date(2023, 12, 31) - timedelta(weeks=week)}" for week in range(52))
        return [
            f"1,{product_id},{-units},SALE,{day}"
            for day, units in zip(days, weekly_units)
            if units
        ]

    sales = [
        *make_weekly_sales(1, [1, 3] * 26),
        *make_weekly_sales(2, [0, 2] * 26),
        *make_weekly_sales(3, [5]),
    ]
    ledger = "\n".join(
        [
            MOVEMENTS_HEADER,
            *sales,
            "1,3,-9,SALE,2023-01-01 23:59",
            "1,3,-9,SALE,2024-01-01",
        ]
    )
    assert_rows(
        run("xyz_classification", inventory_ledger=ledger),
        f"product_id,units_sold,variation,xyz_class\n1,104,0.5,X\n2,52,1,Y\n3,5,{51**0.5},Z",
    )


def test_lost_sales_smooths_daily_rate_toward_other_warehouses(run):
    """In January, North averages 2 units/day over 5 in-stock days and South 1 unit/day over 30."""
    ledger = f"""{MOVEMENTS_HEADER}
        1,1,10,RESTOCK,2022-12-01
        1,1,-10,SALE,2023-01-05
        2,1,30,RESTOCK,2023-01-01
        2,1,-30,SALE,2023-01-30
        1,2,1,RESTOCK,2022-01-01
        1,3,0,ADJUSTMENT,2022-01-01"""
    assert_rows(
        run("lost_sales", "2023-01-01", "2023-01-31", inventory_ledger=ledger),
        f"""warehouse_id,stocked_days,empty_days,daily_rate,lost_units,lost_revenue,is_reliable
        1,5,26,{(10 + 28 * 1) / 33},29.94,299.39,false
        2,30,1,{(30 + 28 * 2) / 58},1.48,14.83,true""",
    )


def test_lost_sales_treats_negative_inventory_as_out_of_stock(run):
    ledger = f"""{MOVEMENTS_HEADER}
        1,1,-1,SALE,2023-01-01
        1,1,-2,SALE,2023-01-04
        2,1,9,RESTOCK,2022-06-01
        2,1,-5,SALE,2023-01-02
        1,2,-4,SALE,2023-01-09"""
    assert_rows(
        run("lost_sales", "2023-01-01", "2023-01-10", inventory_ledger=ledger),
        """product_id,stocked_days,empty_days,sold_while_empty,went_negative,daily_rate,lost_units
        1,0,10,3,true,0.5,2
        2,0,2,4,true,0,0""",
    )


def test_duplicate_postings(run):
    postings = [
        "1,1,-2,SALE,2023-01-01,1",
        "1,1,1,RETURN,2023-01-09,1",
        "1,1,-2,SALE,2023-01-01,2",
        "1,2,-1,SALE,,2",
        "1,1,50,RESTOCK,2023-01-01,1",
        "1,1,-1,DAMAGE,,",
    ]
    ledger = "\n".join(
        [
            f"{MOVEMENTS_HEADER},reference_id",
            *postings,
            *postings,
            "2,1,-2,SALE,2023-01-01,2",
        ]
    )
    lines = f"{ORDER_LINES_HEADER}\n1,1,2,\n1,1,2,\n2,1,2,\n2,1,3,\n2,2,1,"
    assert_rows(
        run("duplicate_postings", inventory_ledger=ledger, order_items=lines),
        """first_ledger_id,posting_count,excess_count,excess_quantity,evidence
        3,2,1,-2,ORDER_LINES
        4,2,1,-1,ORDER_LINES
        5,2,1,50,SAME_INSTANT
        6,2,1,-1,UNVERIFIABLE""",
    )


def test_unbalanced_transfers(run):
    ledger = f"""{MOVEMENTS_HEADER}
        1,1,-5,TRANSFER_OUT,2023-03-01 11:59
        1,1,-5,TRANSFER_OUT,2023-03-01 12:00
        2,1,5,transfer_in,2023-03-04 12:00
        2,1,5,TRANSFER_IN,2023-03-04 12:00
        2,1,5,TRANSFER_IN,2023-03-04 12:00
        1,1,5,TRANSFER_OUT,2023-03-04 12:00
        1,9,-2,TRANSFER_OUT,2023-12-28 12:00
        2,9,2,TRANSFER_IN,2023-12-31 12:01
        2,1,0,TRANSFER_IN,2023-03-04"""
    assert_rows(
        run("unbalanced_transfers", inventory_ledger=ledger),
        """out_ledger_id,in_ledger_id,quantity,cost_value,status
        1,,5,20,LOST
        2,3,5,20,MATCHED
        6,4,5,20,MATCHED
        ,5,5,20,UNEXPECTED
        7,,2,,IN_TRANSIT
        ,9,0,0,UNVERIFIABLE""",
    )


def test_price_history_valuation(run):
    feed = """received_at,sku,unit_price,unit_cost
        2024-01-02,A,10.004,4
        2024-01-03,A,99,99
        2024-01-03,A,12,
        2024-01-04,A,12,
        2024-01-05,A,n/a,1
        2024-01-06,A,10,4
        2024-01-06,B,1,1"""
    tables = {
        "products": "sku,unit_price,unit_cost\nA,10,4",
        "inventory_ledger": f"{MOVEMENTS_HEADER}\n1,1,9,RESTOCK,\n1,1,-1,SALE,2024-01-02 23:59",
        "ledger_feed": f"""ledger_id,{MOVEMENTS_HEADER}
            1,1,1,-7,SALE,
            3,1,1,-2,sale,2024-01-03
            3,1,1,-7,SALE,""",
    }
    assert_rows(
        run("price_history_valuation", product_feed=feed, **tables),
        """period_number,valid_from,valid_to,unit_price,revenue,cogs,closing_stock,closing_value
        1,,2024-01-03,10,10,4,8,32
        2,2024-01-03,2024-01-06,12,24,,6,
        3,2024-01-06,,10,0,0,6,24""",
    )
