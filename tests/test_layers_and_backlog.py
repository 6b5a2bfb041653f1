"""Live regional sales, data retention, the backlog, the export schema and the clean-up of stored tables."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from orderlake.plans import backlog, customers, gold, reports, retention
from orderlake.plans.pipeline import clean_up_tables
from orderlake.sources import store as stores
from orderlake.sources import tables
from orderlake.sources.schemas import ORDER_CHANGE
from orderlake.sources.store import TableStore, lake
from orderlake.streaming import jobs, live_sales
from tests.oracle import assert_same_rows, duckdb_result, spark_result
from tests.test_jobs import EVENTS, event, folder, rows  # noqa: F401


def test_live_sales_equal_reference(spark, sf001):
    found = spark_result(live_sales.live_gold_refresh_job(spark, sf001))
    assert_same_rows(found, duckdb_result(sf001, live_sales.LIVE_SALES_SQL))
    assert sum(row["total_orders"] for row in found) == jobs.orders_current_upsert_job(spark, sf001).count()


def test_live_sales_do_not_depend_on_batches_or_repeats(spark, folder, tmp_path, monkeypatch):  # noqa: F811
    monkeypatch.setattr(live_sales, "COMPACT_EVERY", 2)
    known = customers.stored_customers(spark, folder)
    live = live_sales.LiveSales(spark, str(tmp_path / "live"), known)
    live.initialize(tables.order_docs(spark, folder))
    more = [event(20, "delete", "O3", "2025-02-01T00:00", "2025-02-01T00:00"),  # O3 was the last order from California
            event(21, "update", "O2", "2025-02-02T00:00", "2025-02-02T00:00", total=4.0, customer="C9")]
    batches = [[e] for e in dict.fromkeys(map(repr, EVENTS + more))]
    events = {repr(e): e for e in EVENTS + more}
    for number, (key,) in enumerate(batches):
        for _ in range(2):  # every batch runs again, as after a stop
            live.apply(spark.createDataFrame([events[key]], ORDER_CHANGE), number)
        details = live.order_details()
        assert_same_rows(spark_result(live.sales_by_region()), spark_result(reports.sales_by_region(details)))
    assert rows(details, "order_id", "region", "total_amount") == sorted([
        ("N1", "West", 7.0), ("O2", None, 4.0), ("O4", None, 10.0), ("N2", None, 0.0)], key=lambda r: r[0])
    assert live.orders.current_orders().count() == 4


def test_retention_equals_reference_and_leaves_no_copy(spark, sf0001):
    before = spark_result(reports.sales_by_region_job(spark, sf0001))
    store = lake(spark, sf0001)
    for _ in range(2):
        found = retention.customer_data_retention_job(spark, sf0001)
        assert_same_rows(spark_result(found), duckdb_result(sf0001, retention.CUSTOMER_RETENTION_SQL))
        copies = [store.copies(layer, name) for layer, name in retention.PERSONAL if store.exists(layer, name)]
        assert all(len(paths) == 1 for paths in copies) and len(copies) >= 3
        if _:
            assert copies == earlier  # nothing was written again
        earlier = copies
    joined = store.read("silver", "silver_customer_orders")
    expired = retention.expired_customers(tables.customer_docs(spark, sf0001), tables.order_docs(spark, sf0001))
    gone = joined.join(expired, retention.customer_key(joined["customer_id"]) == F.col("customer_key"), "left_semi")
    assert gone.where("coalesce(first_name, email, street, Customer_name) is not null").isEmpty()
    assert_same_rows(spark_result(reports.sales_by_region_job(spark, sf0001)), before)


def test_clean_up_keeps_old_current_copies_and_those_of_other_runs(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path / "store"))
    for n in (1, 2, 3):
        store.write(spark.range(n), "a", "t")
    store.write(spark.range(7), "a", "single")
    for _ in range(2):
        assert rows(clean_up_tables(store, [("a", "t"), ("a", "single")]), "table_name", "row_count", "copies_left") == [
            ("single", 7, 1), ("t", 3, 1)]
    monkeypatch.setattr(stores, "_written", set())  # as if another run had written the copies
    store.write(spark.range(4), "a", "t")
    assert store.remove_replaced("a", "t") == [f"{store.root}/a/t/v3"]


def test_backlog_by_hand(spark, folder):  # noqa: F811
    """O4 is open in the snapshot; N1 is open for two days; N2 opens on the second day."""
    found = backlog.order_backlog(tables.order_docs(spark, folder), tables.order_changes(spark, folder))
    new, old = dt.date(2025, 1, 1), dt.date(2024, 2, 1)
    ages = [(d - old).days for d in (dt.date(2025, 1, n) for n in (1, 2, 3))]
    assert rows(found, "day", "open_orders", "oldest_order_date", "mean_age_days") == [
        (new, 2, old, ages[0] / 2), (dt.date(2025, 1, 2), 3, old, (ages[1] + 2) / 3),
        (dt.date(2025, 1, 3), 2, old, (ages[2] + 2) / 2)]


def test_backlog_ends_with_the_current_orders(spark, sf001):
    found = backlog.order_backlog_by_day_job(spark, sf001).orderBy(F.desc("day")).limit(1)
    assert_same_rows(spark_result(found), duckdb_result(sf001, backlog.LAST_BACKLOG_SQL))


def brute_force_backlog(orders, events, day):
    state = {}
    for doc in sorted(orders, key=lambda d: d["_id"]):
        if doc["order_id"] is not None:
            state[doc["order_id"]] = doc["status"]
    for e in sorted(events, key=lambda e: (e["cluster_time"], e["change_id"])):
        if e["cluster_time"].date() <= day:
            state[e["order_id"]] = None if e["op"] == "delete" else e["doc_status"]
    return sum(status in backlog.OPEN_STATUSES for status in state.values())


def test_backlog_equals_replay(spark, sf0001):
    orders = duckdb_result(sf0001, "SELECT _id, order_id, status FROM order_docs")
    events = duckdb_result(sf0001, "SELECT * FROM order_changes")
    found = dict(backlog.order_backlog_by_day_job(spark, sf0001).select("day", "open_orders").collect())
    assert len(found) == 90
    for day in list(found)[::13]:
        assert found[day] == brute_force_backlog(orders, events, day)


def test_order_kpis_of_billions_of_lines(spark):
    lines = spark.sql("select 'O1' order_id, 1 quantity, 1.0D total_amount, 9000000000000000000L item_count, "
                      "date'2024-01-01' order_date, date'2024-01-02' shipping_date, 'Shipped' status from range(3)")
    assert gold.order_kpis(lines).first()["total_items_all_orders"] == 3 * 9 * 10**18
