"""Tests for the standard reports on a synthetic shop dataset small enough to verify by hand."""

import pytest

from shelfwise import schema
from shelfwise.catalog import discover_queries
from tests.support import assert_rows, write_tables

SHOP_CSV_BY_TABLE = {
    schema.SUPPLIERS: """
    supplier_id,supplier_name
    1,Acme
    2,Acme
    3,Bolt
    """,
    schema.BRANDS: """
    brand_id,brand_name
    1,Core
    """,
    schema.WAREHOUSES: """
    warehouse_id,location_name
    1,North
    2,South
    """,
    schema.CUSTOMERS: """
    customer_id,first_name,last_name
    1,Ash,One
    2,Blair,Two
    3,Casey,Three
    4,Drew,Four
    5,Eden,Five
    6,Flynn,Six
    """,
    schema.PRODUCTS: """
    product_id,sku,product_name,brand_id,supplier_id,category,unit_cost,unit_price
    1,SKU-1,Phone,1,1,Electronics,60.00,100.00
    2,SKU-2,Cable,1,2,Electronics,8.00,25.00
    3,SKU-3,Mug,1,3,Home,3.00,5.00
    4,SKU-4,Lamp,1,3,Home,10.00,30.00
    5,SKU-5,Rug,1,1,Home,20.00,45.00
    """,
    schema.ORDERS: """
    order_id,order_date,customer_id,warehouse_id,total_amount,status
    1,2023-01-02 10:00,1,1,1275.00,COMPLETED
    2,2023-01-03 10:00,2,1,1000.00,RETURNED
    3,2023-03-10 10:00,3,2,250.00,COMPLETED
    4,2023-03-11 23:00,3,1,300.00,COMPLETED
    5,2023-04-01 10:00,4,1,500.00,COMPLETED
    6,2023-05-01 10:00,5,1,500.00,COMPLETED
    7,2023-12-31 00:00,5,1,400.00,COMPLETED
    8,2023-12-31 09:00,5,1,600.00,COMPLETED
    9,2023-06-01 10:00,6,1,130.00,CANCELLED
    10,2023-06-02 10:00,6,1,45.00,
    """,
    schema.ORDER_ITEMS: """
    order_item_id,order_id,product_id,quantity,final_price
    1,1,1,10,100.00
    2,1,2,5,25.00
    3,1,2,6,25.00
    4,9,1,1,100.00
    5,9,2,1,25.00
    6,9,3,1,5.00
    """,
    schema.LEDGER: """
    ledger_id,warehouse_id,product_id,quantity_change,transaction_type,transaction_date,reference_id
    1,1,1,100,RESTOCK,2023-01-01 08:00,
    2,1,2,30,RESTOCK,2023-01-01 08:00,
    3,2,3,60,RESTOCK,2023-01-01 08:00,
    4,1,1,-10,SALE,2023-01-02 10:00,1
    5,1,2,-11,SALE,2023-01-02 10:00,1
    6,1,1,-10,SALE,2023-01-03 10:00,2
    7,1,1,8,RETURN,2023-01-05 10:00,2
    8,2,3,-50,SALE,2023-03-10 10:00,3
    9,1,2,-12,SALE,2023-03-11 23:00,4
    10,1,2,-7,SALE,2023-03-12 10:00,
    11,1,1,1,RETURN,2023-03-12 11:00,2
    12,1,1,-5,SALE,2023-04-01 10:00,5
    13,1,1,-5,SALE,2023-05-01 10:00,6
    14,2,4,5,RESTOCK,2023-12-30 23:59,
    15,1,1,-4,SALE,2023-12-31 00:00,7
    16,1,1,-6,SALE,2023-12-31 09:00,8
    17,2,3,7,RESTOCK,2024-01-02 08:00,
    """,
}

EXPECTED_CSV_BY_REPORT = {
    "stock_valuation": """
    North,Phone,SKU-1,69,4140.00
    South,Mug,SKU-3,10,30.00
    South,Lamp,SKU-4,5,50.00
    """,
    "customer_rfm": """
    Ash,One,363,1,1275.00,LOST
    Blair,Two,362,1,1000.00,LOST
    Casey,Three,295,2,550.00,STANDARD
    Drew,Four,274,1,500.00,STANDARD
    Eden,Five,0,3,1500.00,CHAMPION
    """,
    "supplier_performance": """
    Acme,2,70,9,13.00
    """,
    "returned_orders_log": """
    2,2023-01-03 10:00,RETURNED,SALE,-10,2023-01-03 10:00
    2,2023-01-03 10:00,RETURNED,RETURN,8,2023-01-05 10:00
    2,2023-01-03 10:00,RETURNED,RETURN,1,2023-03-12 11:00
    """,
    "basket_affinity": """
    Phone,Cable,3
    Phone,Mug,1
    Cable,Mug,1
    """,
    "product_profitability": """
    Electronics,Phone,40,4000.00,2400.00,1600.00,40.00
    Electronics,Cable,30,750.00,240.00,510.00,68.00
    Home,Mug,50,250.00,150.00,100.00,40.00
    """,
    "daily_sales_trends": """
    2023-01-02,21,21,BELOW TREND
    2023-01-03,10,15,BELOW TREND
    2023-03-10,50,27,ABOVE TREND
    2023-03-11,12,23,BELOW TREND
    2023-03-12,7,20,BELOW TREND
    2023-04-01,5,17,BELOW TREND
    2023-05-01,5,15,BELOW TREND
    2023-12-31,10,14,BELOW TREND
    """,
    "daily_business_kpis": """
    2023-01-01,0.00,0.00,0.00,0.00,BELOW TREND,0,0.00
    2023-01-02,1275.00,587.00,46.04,637.50,ABOVE TREND,0,0.00
    2023-01-03,1000.00,400.00,40.00,758.33,ABOVE TREND,0,0.00
    2023-01-05,0.00,0.00,0.00,568.75,BELOW TREND,8,0.00
    2023-03-10,250.00,100.00,40.00,505.00,BELOW TREND,0,0.00
    2023-03-11,300.00,204.00,68.00,470.83,BELOW TREND,0,0.00
    2023-03-12,175.00,119.00,68.00,428.57,BELOW TREND,1,14.29
    2023-04-01,500.00,200.00,40.00,500.00,BELOW TREND,0,0.00
    2023-05-01,500.00,200.00,40.00,389.29,ABOVE TREND,0,0.00
    2023-12-30,0.00,0.00,0.00,246.43,BELOW TREND,0,0.00
    2023-12-31,1000.00,400.00,40.00,389.29,ABOVE TREND,0,0.00
    2024-01-02,0.00,0.00,0.00,353.57,BELOW TREND,0,0.00
    """,
    "abc_classification": """
    Phone,4000.00,80.00,80.00,A
    Cable,750.00,15.00,95.00,B
    Mug,250.00,5.00,100.00,C
    """,
    "monthly_sales_growth": """
    2023-01,2275.00,,,STABLE
    2023-03,725.00,2275.00,-68.13,DECLINE
    2023-04,500.00,725.00,-31.03,DECLINE
    2023-05,500.00,500.00,0.00,STABLE
    2023-12,1000.00,500.00,100.00,GROWTH
    """,
    "dead_stock_alerts": """
    Mug,Home,South,17,51.00,-2
    Lamp,Home,South,5,50.00,1
    """,
    "category_performance": """
    Phone,34,3400.00
    Cable,30,750.00
    """,
}


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("shop"), SHOP_CSV_BY_TABLE)


@pytest.mark.parametrize("name", EXPECTED_CSV_BY_REPORT)
def test_report_matches_expected_rows(spark, shop_dir, name):
    result_df = discover_queries()[name](spark, shop_dir)
    assert_rows(result_df, ",".join(result_df.columns) + EXPECTED_CSV_BY_REPORT[name])
