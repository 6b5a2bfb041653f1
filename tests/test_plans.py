"""Plan shape: no whole-table windows, no Python UDFs, pruned and pushed-down scans."""

from orderlake.plans.baskets import product_pair_counts
from orderlake.plans.gold import gold_orders_analytics
from orderlake.plans.orders import order_grain, order_lines
from orderlake.plans.silver import silver_orders
from orderlake.sources import tables
from orderlake.streaming.current_orders import DOC_FIELDS, newest_versions


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_and_gold_have_no_single_partition_window(spark, sf0001):
    lines = silver_orders(tables.order_docs(spark, sf0001))
    for df in (lines, gold_orders_analytics(lines)):
        plan = _plan(df)
        # Global totals are partial aggregates merged in one small final task;
        # no window operator may pull whole rows together.
        assert "Window" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_order_grain_prunes_columns(spark, sf0001):
    plan = _plan(order_grain(tables.order_docs(spark, sf0001)))
    assert "item_product_ids" not in plan and "item_unit_prices" not in plan
    assert "PushedFilters: [IsNotNull(order_id)]" in plan


def test_silver_moves_whole_documents_once(spark, sf0001):
    plan = _plan(silver_orders(tables.order_docs(spark, sf0001)))
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(dealt) == 1 and "Product_id" not in dealt[0]


def test_pairs_are_brought_together_before_they_are_counted(spark, sf0001):
    plan = _plan(product_pair_counts(order_lines(tables.order_docs(spark, sf0001))))
    _, below = plan.split("Exchange hashpartitioning(product_a", 1)
    assert "HashAggregate(keys=[product_a" not in below


def test_current_orders_are_sorted_once(spark, sf0001):
    state = tables.order_docs(spark, sf0001).selectExpr(
        "order_id", *DOC_FIELDS, "timestamp(null) last_cluster_time", "bigint(null) last_change_id", "false deleted")
    assert _plan(newest_versions(state)).count("Sort [") == 1
