"""Market-basket analysis over each order's newest document.

Each order's basket is its set of distinct non-NULL product ids. Pairs are
counted only among products that are themselves frequent enough (a pair can
never be in more orders than either of its products), which prunes the
candidate pairs before any pair is formed. Most pairs occur in few orders, so
they are brought together before they are counted: a task then holds only its
own share of the pairs, and not every pair that its orders contain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.graph import connected_components
from orderlake.plans.orders import ORDER_LINES_CTE, order_lines
from orderlake.sources import tables

MIN_PAIR_ORDERS = 20


def basket_items(lines: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) pairs of non-NULL products."""
    return lines.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()


def product_pair_counts(lines: DataFrame, min_orders: int = MIN_PAIR_ORDERS) -> DataFrame:
    """Unordered product pairs found together in at least ``min_orders`` orders."""
    items = basket_items(lines)
    n = items.select("order_id").distinct().agg(F.count(F.lit(1))).scalar()
    frequent = (items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") >= min_orders).select("product_id"))
    kept = items.join(frequent, "product_id", "left_semi")
    baskets = kept.groupBy("order_id").agg(F.sort_array(F.collect_list("product_id")).alias("basket"))
    firsts = baskets.select("basket", F.posexplode("basket").alias("place", "product_a"))
    pairs = firsts.select("product_a", F.explode(F.slice(
        "basket", F.col("place") + 2, F.size("basket"))).alias("product_b"))
    counts = (pairs.repartition("product_a", "product_b").groupBy("product_a", "product_b")
              .agg(F.count(F.lit(1)).alias("orders_together"))
              .where(F.col("orders_together") >= min_orders))
    return counts.withColumn("support", F.col("orders_together") / n)


def product_copurchase_components(lines: DataFrame,
                                  min_orders: int = MIN_PAIR_ORDERS) -> DataFrame:
    pairs = product_pair_counts(lines, min_orders)
    labels = connected_components(pairs, "product_a", "product_b")
    return labels.select(F.col("node").alias("product_id"), "component")


def _lines(spark, folder):
    return order_lines(tables.order_docs(spark, folder))


def product_pair_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return product_pair_counts(_lines(spark, folder))


def product_copurchase_components_job(spark: SparkSession, folder: str) -> DataFrame:
    return product_copurchase_components(_lines(spark, folder))


# --- SQL checks (DuckDB) ----------------------------------------------------

PRODUCT_PAIR_COUNTS_SQL = f"""WITH {ORDER_LINES_CTE},
b AS (SELECT DISTINCT order_id, product_id FROM lines WHERE product_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM b)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together,
       count(*) / any_value(n.n) AS support
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id, n
GROUP BY ALL HAVING count(*) >= 20"""
