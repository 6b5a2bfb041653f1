"""Jobs over a small invented source folder, with results worked out by hand."""

import datetime as dt
import json

import pytest

from orderlake.plans import customer_analytics, exports, gold, incremental, pipeline, validation
from orderlake.sources.schemas import CUSTOMER_DOC, EXPORT_LINE, ORDER_CHANGE, ORDER_DOC, STATE_REGION
from orderlake.sources.store import TableStore, lake
from orderlake.sources import tables
from orderlake.streaming import jobs
from orderlake.streaming.current_orders import CurrentOrdersSync


def oid(day: str, n: int = 0) -> str:
    """A document id made on the given day."""
    return f"{int(dt.datetime.fromisoformat(day + 'T00:00:00+00:00').timestamp()):08x}{n:016x}"


def order(day, number, customer="C1", status="Shipped", total=10.0, ordered="2024-01-01", shipped="2024-01-03",
          items=(("P1", 1, 10.0),)):
    products_, quantities, prices = (list(x) for x in zip(*items)) if items else ([], [], [])
    return (oid(day, number), customer, products_, quantities, prices, ordered, f"O{number}", shipped, status, total)


ORDERS = [
    order("2024-01-02", 1),
    order("2024-03-01", 2, total=20.0, shipped="2024-01-05"),
    order("2024-02-02", 3, "C2", ordered="2024-02-01", shipped="2024-02-10", total=5.0),
    order("2024-02-03", 4, "C9", "Pending", ordered="2024-02-01", shipped=None, items=(("P2", 3, 1.0), ("P1", 1, 2.0))),
]
CUSTOMERS = [(oid("2023-01-01", 1), None, None, "ca ", None, "C1", None, "Ana", "Lee", None, "2023-01-01"),
             (oid("2023-01-01", 2), None, None, "CA", None, "C2", None, "Bo", None, None, "2023-01-01")]


def event(number, op, order_id, at, arrived, status="Pending", total=1.0, customer="C1"):
    doc = [None] * 8 if op == "delete" else [customer, ["P1"], [1], [total], "2025-01-01", None, status, total]
    return (number, op, order_id, dt.datetime.fromisoformat(at), dt.datetime.fromisoformat(arrived), *doc)


EVENTS = [
    event(1, "insert", "N1", "2025-01-01T00:00", "2025-01-20T00:00"),
    event(1, "insert", "N1", "2025-01-01T00:00", "2025-01-20T00:00"),  # delivered twice
    event(3, "update", "N1", "2025-01-03T00:00", "2025-01-05T00:00", "Shipped", 7.0, "C2"),  # arrived 15 days earlier
    event(2, "update", "N1", "2025-01-02T00:00", "2025-01-21T00:00", "Processing"),
    event(4, "delete", "O1", "2025-01-02T00:00", "2025-01-02T00:00"),
    event(5, "insert", "N2", "2025-01-02T00:00", "2025-01-02T00:00", total=None, customer="C9"),
]


def export(**doc) -> str:
    return json.dumps(doc)


LINES = [  # made-up lines of export files
    export(_id={"$oid": oid("2025-02-01", 1)}, order_id="O1", order_date="2024-05-01", total_amount=99.0),
    export(order_id="X1", order_date="2024-05-02", total_amount=1.0),
    "not json",
]


@pytest.fixture()
def folder(spark, tmp_path):
    """Every collection as a folder of part files."""
    rows = {"order_docs": (ORDERS, ORDER_DOC), "customer_docs": (CUSTOMERS, CUSTOMER_DOC),
            "state_regions": ([("CA", "West")], STATE_REGION), "order_changes": (EVENTS, ORDER_CHANGE),
            "order_export_lines": ([(i, "f", i, line) for i, line in enumerate(LINES)], EXPORT_LINE)}
    for name, (data, schema) in rows.items():
        spark.createDataFrame(data, schema).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_late_loaded_orders(spark, folder):
    late = customer_analytics.late_loaded_orders_job(spark, folder)
    assert rows(late, "order_id", "days_late") == [("O2", 60)]


def test_merged_exports_and_months_after_reruns(spark, folder):
    for _ in range(2):
        merged = exports.bronze_orders_merge_exports_job(spark, folder)
        assert rows(merged, "order_id", "total_amount") == [
            ("O1", 99.0), ("O2", 20.0), ("O3", 5.0), ("O4", 10.0), ("X1", 1.0)]
        months = incremental.sales_by_month_incremental_job(spark, folder)
        assert rows(months, "order_year", "order_month", "total_sales", "total_orders") == [
            (2024, 1, 20.0, 1), (2024, 2, 15.0, 2), (2024, 5, 100.0, 2)]


def test_months_follow_bronze_whoever_changes_it(spark, folder):
    expected = [(2024, 1, 20.0, 1), (2024, 2, 15.0, 2), (2024, 5, 100.0, 2)]

    def months():
        return rows(incremental.sales_by_month_incremental_job(spark, folder),
                    "order_year", "order_month", "total_sales", "total_orders")

    store = lake(spark, folder)
    assert months() == expected
    copies = store.copies("bronze", "bronze_orders"), store.copies("gold", "sales_by_month")
    assert months() == expected  # documents that bronze holds already write nothing
    assert copies == (store.copies("bronze", "bronze_orders"), store.copies("gold", "sales_by_month"))
    pipeline.bronze_orders_load_job(spark, folder)  # back to the raw snapshot
    exports.bronze_orders_merge_exports_job(spark, folder)
    assert months() == expected
    exports.merge_into_bronze(store, spark.createDataFrame([order("2025-03-01", 1, ordered="2024-06-01", total=3.0)], ORDER_DOC))
    assert months() == expected[:2] + [(2024, 5, 1.0, 1), (2024, 6, 3.0, 1)]


def test_full_refresh_takes_merged_exports_to_gold(spark, folder, tmp_path):
    sources = [tables.collection_path(folder, name) for name in ("order_docs", "customer_docs")]
    late = export(_id={"$oid": oid("2025-02-01", 4)}, order_id="O4", order_date="2024-02-01", status="Completed",
                  total_amount=50.0, items=[{"product_id": "P7", "quantity": 1, "unit_price": 50.0}])
    lines = spark.createDataFrame([(1, "f", 1, late)], EXPORT_LINE)
    store = TableStore(spark, str(tmp_path / "store"))
    pipeline.run_full_refresh(spark, *sources, store.root, export_lines=lines)
    assert rows(store.read("gold", "gold_sales_metrics"), "product_id", "total_orders") == [("P1", 4), ("P7", 4)]


def test_reclustering_takes_the_stored_gold_tables(spark, folder):
    store = lake(spark, folder)
    gold.gold_orders_analytics_build_job(spark, folder)
    stored = gold.gold_sales_metrics_build_job(spark, folder)
    store.write(stored.where("product_id = 'P1'"), "gold", "gold_sales_metrics")
    assert rows(pipeline.gold_tables_zorder_job(spark, folder), "product_id") == [("P1",)]


def test_export_stream_lands_each_line_once(spark, folder):
    for _ in range(2):
        assert rows(jobs.export_files_stream_ingest_job(spark, folder), "line_id", "order_id") == [(0, "O1"), (1, "X1")]
    assert rows(exports.export_lines_quarantine_job(spark, folder), "line_id", "reason") == [(2, "not_json")]


def test_streams_count_each_event_once_however_late(spark, folder, tmp_path):
    for _ in range(2):  # the second run resumes from the checkpoint
        assert rows(jobs.change_feed_bronze_append_job(spark, folder), "change_id") == [(i,) for i in range(1, 6)]
        enriched = jobs.change_enrichment_with_customers_job(spark, folder)
        assert sorted(map(str, enriched.select("change_id", "customer_name", "region").collect())) == sorted(
            map(str, spark.createDataFrame([(1, "Ana Lee", "West"), (2, "Ana Lee", "West"), (3, "Bo", "West"),
                                            (5, None, None)], "change_id long, customer_name string, region string")
                .collect()))
        assert rows(jobs.daily_inserted_revenue_job(spark, folder), "new_orders", "inserted_amount") == [
            (1, 0.0), (1, 1.0)]
        current = jobs.orders_current_upsert_job(spark, folder)
        assert rows(current.where("last_change_id > 0"), "order_id", "status") == [("N1", "Shipped"), ("N2", "Pending")]
        assert current.where("order_id = 'O1'").isEmpty() and current.count() == 5
    extra = [event(9, "insert", "N3", "2024-12-01T00:00", "2024-12-01T00:00")]  # a file that comes very late
    spark.createDataFrame(extra, ORDER_CHANGE).write.mode("append").parquet(str(tmp_path / "order_changes.parquet"))
    assert jobs.change_feed_bronze_append_job(spark, folder).count() == 6
    assert jobs.orders_current_upsert_job(spark, folder).count() == 6


def test_hourly_counts_leave_out_only_events_behind_the_limit(spark, folder):
    def hours():
        return [(str(r["window_start"])[:13], r["inserts"], r["updates"], r["replaces"], r["deletes"], r["total"])
                for r in jobs.hourly_change_counts_job(spark, folder).orderBy("window_start").collect()]

    def arrive(*events):
        spark.createDataFrame(events, ORDER_CHANGE).write.mode("append").parquet(f"{folder}/order_changes.parquet")

    first = [("2025-01-01 00", 1, 0, 0, 0, 1), ("2025-01-02 00", 1, 1, 0, 1, 3), ("2025-01-03 00", 0, 1, 0, 0, 1)]
    assert hours() == hours() == first
    arrive(event(20, "insert", "L0", "2025-02-01T05:00", "2025-02-01T05:00"),
           event(21, "insert", "L1", "2025-01-25T05:00", "2025-02-01T05:00:10"),  # exactly at the limit
           event(22, "insert", "L2", "2025-01-25T04:59", "2025-02-01T05:00:10"),  # behind it, in the same minute
           event(23, "insert", "L3", "2025-01-20T04:00", "2025-02-02T00:00"),  # behind it, a day later
           event(24, "insert", "L4", "2025-01-20T03:00", "2025-02-01T05:00"))  # arrived with the newest, not after it
    later = [("2025-01-20 03", 1, 0, 0, 0, 1), ("2025-01-25 05", 1, 0, 0, 0, 1), ("2025-02-01 05", 1, 0, 0, 0, 1)]
    assert hours() == first + later
    arrive(event(25, "delete", "L0", "2025-01-24T00:00", "2025-02-03T00:00"),  # behind an earlier batch
           event(26, "delete", "L0", "2025-02-01T05:30", "2025-02-03T00:00"))
    assert hours() == first + later[:2] + [("2025-02-01 05", 1, 0, 0, 1, 2)]


def test_stream_of_one_file_equals_part_files(spark, folder, tmp_path):
    part = tmp_path / "one"
    spark.createDataFrame(EVENTS, ORDER_CHANGE).coalesce(1).write.parquet(str(part / "parts"))
    next((part / "parts").glob("*.parquet")).rename(part / "order_changes.parquet")
    assert jobs.change_feed_bronze_append_job(spark, str(part)).count() == 5


def test_small_batches_write_only_their_orders_and_compact(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr("orderlake.streaming.current_orders.COMPACT_EVERY", 3)
    sync = CurrentOrdersSync(spark, str(tmp_path / "state"))
    sync.initialize(tables.order_docs(spark, folder))
    for batch in range(5):
        sync.apply(spark.createDataFrame([event(batch, "insert", f"B{batch}", "2025-01-01T00:00", "2025-01-01T00:00")],
                                         ORDER_CHANGE), batch)
        assert spark.read.parquet(f"{sync.changes}/batch_id={batch}").count() == 1
        assert sync.current_orders().count() == 5 + batch
    assert sync.store.read("state", "current_orders").count() == 4 + 3


def test_gold_tables_keep_their_rows_when_reclustered(spark, folder):
    found = pipeline.gold_tables_zorder_job(spark, folder)
    before = gold.gold_sales_metrics_build_job(spark, folder)
    assert found.exceptAll(before).isEmpty() and before.exceptAll(found).isEmpty()
    assert rows(found, "product_id") == [("P1",), ("P2",)]


def test_sales_metrics_without_order_ids_or_of_huge_tables(spark):
    lines = spark.createDataFrame([(None, "P1", 1, 1.0, 1 << 62), (None, "P2", 1, 1.0, 1 << 62)],
                                  "order_id string, Product_id string, quantity int, total_amount double, "
                                  "item_count long").selectExpr(
        "*", "date'2024-01-01' order_date", "date'2024-01-02' shipping_date", "'Shipped' status")
    assert rows(gold.gold_sales_metrics(lines), "product_id") == [("P1",), ("P2",)]
    named = lines.selectExpr("* except (order_id)", "'O1' order_id")
    assert gold.gold_sales_metrics(named).first()["average_items_per_order"] == 2.0 * (1 << 62)
    assert gold.gold_sales_metrics(lines.limit(0)).collect()[0]["total_orders"] == 0


def test_orders_that_break_rules_go_to_quarantine(spark):
    good = order("2024-01-02", 1)
    fields = [f.name for f in ORDER_DOC]
    broken = {
        "missing_order_id": {"order_id": ""}, "missing_customer_id": {"customer_id": None},
        "bad_order_date": {"order_date": "2024-02-30"}, "bad_shipping_date": {"shipping_date": "TBD"},
        "ships_before_order": {"shipping_date": "2023-12-31"}, "bad_status": {"status": "shipped"},
        "no_items": {"item_product_ids": None, "item_quantities": None, "item_unit_prices": None},
        "bad_item": {"item_quantities": [0]}, "bad_total": {"total_amount": float("nan")},
    }
    docs = [good] + [tuple((dict(zip(fields, good)) | change | {"_id": code}).values()) for code, change in broken.items()]
    docs.append(docs[1])
    kept, bad = validation.validate_orders(spark.createDataFrame(docs, ORDER_DOC))
    assert {r["oid"]: r["reasons"] for r in bad.collect()} == {code: [code] for code in broken}
    assert bad.count() == len(broken) and [tuple(r) for r in kept.collect()] == [good]


@pytest.mark.parametrize("lists", [
    {"item_quantities": None}, {"item_product_ids": []}, {"item_unit_prices": [1.0, 2.0]}])
def test_items_with_a_missing_or_shorter_list_are_bad(spark, lists):
    fields = [f.name for f in ORDER_DOC]
    doc = tuple((dict(zip(fields, order("2024-01-02", 1))) | lists).values())
    kept, bad = validation.validate_orders(spark.createDataFrame([doc], ORDER_DOC))
    assert kept.isEmpty() and bad.first()["reasons"] == ["bad_item"]


def test_stopped_write_leaves_the_old_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.write(spark.range(3), "a", "t")
    half = tmp_path / "store" / "a" / "t" / "v2"  # what a write that stopped part-way leaves
    spark.range(99).write.parquet(str(half))
    (half / "_SUCCESS").unlink()
    assert store.read("a", "t").count() == 3
    store.write(store.read("a", "t").union(spark.range(1)), "a", "t")
    assert store.read("a", "t").count() == 4


def test_each_source_folder_has_one_lake(spark):
    assert lake(spark, "/x/y/").root == lake(spark, "/x/y").root != lake(spark, "/z/y").root
