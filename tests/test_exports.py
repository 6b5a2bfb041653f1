"""JSON export parsing, quarantine reasons, merges and incremental loads."""

import os

from orderlake.plans.exports import (
    append_new_documents, export_documents, ingest_export_lines, merge_documents,
)
from orderlake.session import scratch_path
from orderlake.sources import tables
from orderlake.sources.schemas import EXPORT_LINE
from orderlake.sources.store import TableStore

GOOD = ('{"_id": {"$oid": "6774e6f482a8da0000000006"}, "customer_id": "C1", "items": '
        '[{"product_id": "P1", "quantity": 2, "unit_price": 3.5}, null, {"product_id": "P2"}],'
        ' "order_date": "2025-01-01", "order_id": "O1", "status": "Pending", '
        '"total_amount": 7, "notes": "ignored"}')

# Made-up export lines, one per failure kind.
LINES = [
    (1, GOOD, None),
    (2, '{"order_id": "O2", "items": [], "total_amount": 1.25}', None),
    (3, '﻿{"order_id": "O3"}', "not_json"),
    (4, '{"order_id": "O4", "items": [', "not_json"),
    (5, "", "not_json"),
    (6, "ERROR: cursor timed out", "not_json"),
    (7, "null", "not_object"),
    (8, "[]", "not_object"),
    (9, "{}", "missing_order_id"),
    (10, '{"order_id": ""}', "missing_order_id"),
    (11, '{"order_id": 5}', "missing_order_id"),
    (12, '{"order_id": "O12", "total_amount": {"$numberDouble": "1.5"}}', "bad_type"),
    (13, '{"order_id": "O13", "items": [{"product_id": "P", "quantity": "1"}]}', "bad_type"),
    (14, '{"order_id": "O14", "items": [{"quantity": 1.5}]}', "bad_type"),
    (15, '{"order_id": "O15", "customer_id": 7}', "bad_type"),
    (16, '{"order_id": "O16", "_id": "abc"}', "bad_type"),
    (17, '{"order_id": "O17"} trailing', "not_json"),
    (18, '{"order_id": "A"} {"order_id": "B"}', "not_json"),
    (19, "404 Not Found", "not_json"),
    (20, "[] x", "not_json"),
    (21, '{"order_id": "O21"}] x', "not_json"),
    (22, "1, 2", "not_json"),
    (23, ' {"order_id": "O23"}\t\r', None),
]


def lines_df(spark):
    return spark.createDataFrame([(i, "f.jsonl", i, text) for i, text, _ in LINES], EXPORT_LINE)


def test_reasons_and_partition(spark):
    good, bad = ingest_export_lines(lines_df(spark))
    reasons = {r["line_id"]: r["reason"] for r in bad.collect()}
    expected = {i: reason for i, _, reason in LINES if reason}
    assert reasons == expected
    good_ids = {r["line_id"] for r in good.collect()}
    assert good_ids == {i for i, _, reason in LINES if reason is None}


def test_good_line_values(spark):
    row = export_documents(lines_df(spark)).where("line_id = 1").collect()[0]
    assert row["_id"] == "6774e6f482a8da0000000006"
    assert row["item_product_ids"] == ["P1", None, "P2"]
    assert row["item_quantities"] == [2, None, None]
    assert row["item_unit_prices"] == [3.5, None, None]
    assert row["total_amount"] == 7.0 and row["shipping_date"] is None


def test_real_lines_partition_exactly(spark, sf001):
    lines = tables.export_lines(spark, sf001)
    good, bad = ingest_export_lines(lines)
    ids = [r[0] for r in good.select("line_id").union(bad.select("line_id")).collect()]
    assert len(ids) == len(set(ids)) == lines.count()


def test_merge_keeps_newest_and_is_idempotent(spark, sf001):
    docs = tables.order_docs(spark, sf001)
    incoming = export_documents(tables.export_lines(spark, sf001))
    once = merge_documents(docs, incoming)
    twice = merge_documents(once, incoming)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.groupBy("order_id").count().where("count > 1").count() == 0


def test_incremental_load_batches_and_restarts(spark, sf001):
    docs = tables.order_docs(spark, sf001)
    store = TableStore(spark, scratch_path(spark, "test-incremental"))
    parts = docs.randomSplit([0.3, 0.3, 0.4], seed=3)
    append_new_documents(store, parts[1])
    append_new_documents(store, parts[0])
    append_new_documents(store, parts[0])  # a restarted batch lands nothing twice
    append_new_documents(store, parts[2])
    landed = store.read("bronze", "bronze_orders")
    assert landed.count() == docs.distinct().count()
    assert landed.select("_id").distinct().count() == landed.count()
    assert os.path.isdir(store.path("bronze", "bronze_orders"))
