"""Clustering keeps rows and gives disjoint per-file ranges; the full refresh reruns."""

import glob

import pyarrow.parquet as pq

from orderlake.operators.layout import cluster_by
from orderlake.plans.gold import gold_sales_metrics
from orderlake.plans.pipeline import run_full_refresh
from orderlake.plans.silver import silver_orders
from orderlake.session import scratch_path
from orderlake.sources import tables
from orderlake.sources.store import TableStore


def _file_ranges(path, column):
    ranges = []
    for f in glob.glob(f"{path}/*.parquet"):
        col = pq.read_table(f, columns=[column]).column(column).drop_null().to_pylist()
        if col:
            ranges.append((min(col), max(col)))
    return sorted(ranges)


def test_cluster_by_product_is_disjoint_and_lossless(spark, sf001):
    gold = gold_sales_metrics(silver_orders(tables.order_docs(spark, sf001)))
    store = TableStore(spark, scratch_path(spark, "test-layout"))
    path = store.write(cluster_by(gold, ["product_id"], 6), "gold", "gold_sales_metrics")
    stored = store.read("gold", "gold_sales_metrics")
    assert stored.exceptAll(gold).count() == 0 and gold.exceptAll(stored).count() == 0
    ranges = _file_ranges(path, "product_id")
    assert len(ranges) > 1
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi <= lo


def test_multi_column_zorder_keeps_rows(spark, sf001):
    grain = tables.order_docs(spark, sf001).select("order_id", "total_amount")
    clustered = cluster_by(grain, ["order_id", "total_amount"], 4)
    assert clustered.exceptAll(grain).count() == 0 and grain.exceptAll(clustered).count() == 0


def test_full_refresh_counts_and_rerun(spark, sf0001):
    root = scratch_path(spark, "test-refresh")
    orders = tables.collection_path(sf0001, "order_docs")
    customers = tables.collection_path(sf0001, "customer_docs")
    first = {r[0]: r[1] for r in run_full_refresh(spark, orders, customers, root).collect()}
    again = {r[0]: r[1] for r in run_full_refresh(spark, orders, customers, root).collect()}
    assert first == again
    assert first["bronze_orders"] == tables.order_docs(spark, sf0001).count()
    assert first["silver_orders"] == silver_orders(tables.order_docs(spark, sf0001)).count()
    assert first["gold_customer_kpis"] == 1
    assert len(first) == 8
