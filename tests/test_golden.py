"""A one-order sample run, and hand-checked edge cases."""

import datetime as dt
import math

import pytest

from orderlake.plans.gold import gold_customer_kpis, gold_orders_analytics, gold_sales_metrics
from orderlake.plans.orders import order_grain
from orderlake.plans.reports import (
    headline_kpis, sales_by_customer, sales_by_month, sales_by_product, sales_by_year,
)
from orderlake.plans.orders import order_lines
from orderlake.plans.silver import silver_customer_orders, silver_customers, silver_orders
from orderlake.sources.schemas import CUSTOMER_DOC, ORDER_DOC


def orders_df(spark, rows):
    return spark.createDataFrame(rows, ORDER_DOC)


def customers_df(spark, rows):
    return spark.createDataFrame(rows, CUSTOMER_DOC)


def order(oid, order_id, cust, od, sd, status, total, items):
    ids = None if items is None else [i[0] for i in items]
    qs = None if items is None else [i[1] for i in items]
    ps = None if items is None else [i[2] for i in items]
    return (f"{oid:024x}", cust, ids, qs, ps, od, order_id, sd, status, total)


def customer(oid, cid, first, last, state, reg):
    return (f"{oid:024x}", None, None, state, None, cid, None, first, last, None, reg)


@pytest.fixture()
def sample(spark):
    docs = orders_df(spark, [order(1, "O1001", "C123", "2023-08-15", "2023-08-20", "Shipped",
                                   250.75, [("P001", 2, 50.0), ("P002", 3, 50.25)])])
    custs = spark.createDataFrame(
        [("6721ca3966b77e95a9b1be11", "123 Elm Street", "Springfield", "IL", "62704", "C123",
          "jane.smith@example.com", "Jane", "Smith", "555-1234", "2020-05-10")], CUSTOMER_DOC)
    return docs, custs


def test_sample_silver(sample):
    docs, custs = sample
    lines = silver_orders(docs).collect()
    assert len(lines) == 2
    assert {r["total_amount"] for r in lines} == {250.75}
    assert {r["item_count"] for r in lines} == {5}
    joined = silver_customer_orders(silver_orders(docs), silver_customers(custs)).collect()
    assert [r["Customer_name"] for r in joined] == ["Jane Smith", "Jane Smith"]
    assert len(joined[0]) == 20


def test_sample_gold(sample):
    docs, custs = sample
    row = gold_orders_analytics(silver_orders(docs)).collect()
    assert [tuple(r) for r in row] == [(501.5, 5, 501.5, 5.0, 1, 10, 5.0, "Shipped", 2)]
    sales = sorted(tuple(r) for r in gold_sales_metrics(silver_orders(docs)).collect())
    assert sales == [(1003.0, 1, 1003.0, 5, 10.0, 100.0, 5.0, "P001", 501.5),
                     (1003.0, 1, 1003.0, 5, 10.0, 100.0, 5.0, "P002", 501.5)]
    kpis = gold_customer_kpis(silver_customers(custs), "2025-01-01").collect()[0]
    assert tuple(kpis) == (1, 1697.0, dt.date(2020, 5, 10), dt.date(2020, 5, 10))


@pytest.fixture()
def edge(spark):
    # Made-up documents covering fan-out, reloads, NULLs, junk dates and orphans.
    docs = orders_df(spark, [
        order(1, "E1", "K1", "2024-01-10", "2024-01-13", "Shipped", 40.0,
              [("X", 1, 10.0), ("Y", 2, 15.0)]),
        order(2, "E1", "K1", "2024-01-10", "2024-01-13", "Shipped", 40.0,
              [("X", 1, 10.0), ("Y", 2, 15.0)]),
        order(3, "E2", "K2", "2024-01-31", "2024-02-06", "Completed", 30.0, [("X", 3, 10.0)]),
        order(4, "E3", "K1", "2024-02-01", None, "Pending", None, [("Y", None, 15.0)]),
        order(5, "E4", "K9", "junk", "2025-01-02", "shipped", 20.0,
              [("X", 1, 10.0), ("X", 1, 10.0)]),
        order(6, "E5", "K2", "2025-03-01", "2025-03-02", "Shipped", 5.0, []),
        order(7, None, "K2", "2025-03-05", "2025-03-04", "Shipped", 10.0, [("X", 1, 10.0)]),
    ])
    custs = customers_df(spark, [
        customer(1, "K1", "Ada", "Lane", "OR", "2023-01-01"),
        customer(2, "K1", "Ada", "Lane", "OR", "2023-01-01"),
        customer(3, "K2", None, "Moss", None, "junk"),
        customer(4, "K3", "Kit", "Vale", "WA", "2024-01-01"),
    ])
    return docs, custs


def test_edge_silver_and_gold(edge):
    docs, custs = edge
    lines = silver_orders(docs)
    assert lines.count() == 6
    assert lines.select("item_count").distinct().collect()[0][0] == 12
    assert silver_customers(custs).count() == 3
    joined = silver_customer_orders(lines, silver_customers(custs)).collect()
    assert len(joined) == 5
    assert {r["Customer_name"] for r in joined if r["customer_id"] == "K2"} == {"Moss"}
    analytics = {r["status"]: tuple(r) for r in gold_orders_analytics(lines).collect()}
    assert analytics["Shipped"][:7] == (140.0, 8, 28.0, 1.6, 5, 72, 2.75)
    assert {s: r[8] for s, r in analytics.items()} == \
        {"Shipped": 3, "Completed": 1, "Pending": 1, "shipped": 1}
    sales = {r["product_id"]: tuple(r) for r in gold_sales_metrics(lines).collect()}
    first = sales["X"]
    assert first[:5] == (840.0, 4, 210.0, 8, 18.0)
    assert math.isclose(first[5], 4 / 6 * 100) and math.isclose(first[6], 5 / 3)
    assert (sales["X"][8], sales["Y"][8]) == (560.0, 280.0)
    kpis = gold_customer_kpis(silver_customers(custs), "2025-01-01").collect()[0]
    assert tuple(kpis) == (3, 548.5, dt.date(2023, 1, 1), dt.date(2024, 1, 1))


def test_edge_documented_reports(edge):
    docs, _ = edge
    grain = order_grain(docs)
    assert grain.count() == 5
    k = headline_kpis(grain).collect()[0]
    assert tuple(k)[:5] == (95.0, 5, 19.0, 8, 1.6)
    assert math.isclose(k["order_fulfillment_rate"], 60.0) and k["average_shipping_time"] == 2.0
    by_product = {r["product_id"]: r["revenue"] for r in sales_by_product(order_lines(docs)).collect()}
    assert by_product == {"X": 60.0, "Y": 30.0}
    by_customer = {r["customer_id"]: r["total_sales"] for r in sales_by_customer(grain).collect()}
    assert by_customer == {"K1": 40.0, "K2": 35.0, "K9": 20.0}
    by_month = {(r["order_year"], r["order_month"]): r["total_sales"]
                for r in sales_by_month(grain).collect()}
    assert by_month == {(2024, 1): 70.0, (2024, 2): 0.0, (2025, 3): 5.0, (None, None): 20.0}
    by_year = {r["order_year"]: r["total_sales"] for r in sales_by_year(grain).collect()}
    assert by_year == {2024: 70.0, 2025: 5.0, None: 20.0}


def test_empty_input(spark):
    empty = silver_orders(orders_df(spark, []))
    assert gold_orders_analytics(empty).count() == 0
    rows = gold_sales_metrics(empty).collect()
    assert len(rows) == 1 and rows[0]["total_orders"] == 0
    assert all(rows[0][c] is None for c in rows[0].asDict() if c != "total_orders")
