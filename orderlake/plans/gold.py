"""Gold layer: the line-level (compatibility) KPI tables over silver rows.

These keep the established line-level figures, which are inflated on purpose: an
order's total is repeated on each of its lines and then summed, and the sales
table sums that grand total once more per line. Use
:mod:`orderlake.plans.reports` for figures that count each order once.

Each KPI is computed in one global aggregate and one grouped aggregate. The
global figures are attached to the grouped rows as scalar subqueries, which
Spark evaluates once and merges into a single job, instead of joining many
one-row frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.expressions import days_between, is_fulfilled, safe_ratio, tenure_days
from orderlake.operators.layout import cluster_by
from orderlake.plans.silver import (
    SILVER_CUSTOMERS_CTE, SILVER_ORDERS_CTE, silver_customers_build_job, silver_orders_build_job,
)
from orderlake.sources.store import publish

# Gold tables and the column each is clustered by.
GOLD_CLUSTERING = {"gold_orders_analytics": "status", "gold_sales_metrics": "product_id"}

ORDER_ANALYTICS_COLUMNS = ["total_revenue", "total_quantity_sold", "average_order_value",
                           "average_quantity_per_order", "total_orders",
                           "total_items_all_orders", "average_fulfillment_time", "status",
                           "shipment_status_count"]
SALES_METRICS_COLUMNS = ["total_sales", "total_orders", "average_order_value",
                         "total_quantity_sold", "average_items_per_order",
                         "order_fulfillment_rate", "average_shipping_time", "product_id",
                         "total_revenue_by_product"]


# Base symbols over silver lines: N rows, T summed totals, Q summed quantity,
# Q0 the item_count carried on every row, D distinct non-NULL order ids, and
# G order-id groups (a NULL id counts as one more).
def _n() -> Column:
    return F.count(F.lit(1))


def _t() -> Column:
    return F.sum("total_amount")


def _q() -> Column:
    return F.sum("quantity").cast("bigint")


def _q0() -> Column:
    return F.max("item_count").cast("bigint")


def _d() -> Column:
    return F.count_distinct("order_id")


def _g() -> Column:
    return F.count_distinct(F.struct("order_id"))


def order_kpis(lines: DataFrame) -> DataFrame:
    """The seven line-level order KPIs, as one row."""
    return lines.agg(
        _t().alias("total_revenue"),
        _q().alias("total_quantity_sold"),
        safe_ratio(_t(), _g()).alias("average_order_value"),
        safe_ratio(_q(), _g()).alias("average_quantity_per_order"),
        _g().alias("total_orders"),
        (_n().cast("decimal(19,0)") * _q0().cast("decimal(19,0)")).cast("decimal(38,0)")
        .alias("total_items_all_orders"),
        F.avg(days_between("order_date", "shipping_date")).alias("average_fulfillment_time"),
    )


def order_status_counts(lines: DataFrame) -> DataFrame:
    """Lines per status, NULL status included."""
    return lines.groupBy("status").agg(F.count(F.lit(1)).alias("shipment_status_count"))


def gold_orders_analytics(lines: DataFrame) -> DataFrame:
    """The order KPIs repeated on one row per status with its line count.

    An empty input gives no rows.
    """
    kpis = order_kpis(lines)
    attached = {c: kpis.select(c).scalar() for c in kpis.columns}
    return order_status_counts(lines).withColumns(attached).select(*ORDER_ANALYTICS_COLUMNS)


def sales_kpis(lines: DataFrame) -> DataFrame:
    """The seven line-level sales KPIs, as one row."""
    n, t = _n(), _t()
    return lines.agg(
        (n.cast("double") * t).alias("total_sales"),
        _d().alias("total_orders"),
        safe_ratio(n.cast("double") * t, _d()).alias("average_order_value"),
        _q().alias("total_quantity_sold"),
        safe_ratio(n.cast("double") * _q0(), _d()).alias("average_items_per_order"),
        safe_ratio(F.count_if(is_fulfilled("status")), n, 100.0).alias("order_fulfillment_rate"),
        F.avg(F.when(F.col("status") == "Shipped", days_between("order_date", "shipping_date")))
        .alias("average_shipping_time"),
    )


def gold_sales_metrics(lines: DataFrame) -> DataFrame:
    """The sales KPIs attached to one row per product with its revenue figure.

    A product's figure is its line count times the grand total of
    ``total_amount`` (prices play no part). An empty input gives one row with
    total_orders 0 and everything else NULL.
    """
    kpis = sales_kpis(lines)
    grand_total = lines.agg(_t()).scalar()
    per_product = (lines.groupBy(F.col("Product_id").alias("product_id"))
                   .agg(F.count(F.lit(1)).alias("_lines"))
                   .select("product_id",
                           (F.col("_lines").cast("double") * grand_total)
                           .alias("total_revenue_by_product")))
    attached = {c: kpis.select(c).scalar() for c in kpis.columns}
    with_kpis = per_product.withColumns(attached).select(*SALES_METRICS_COLUMNS)
    no_lines = lines.agg(_n().alias("_lines")).where("_lines = 0")
    empty_row = no_lines.select(
        *[F.lit(0 if c == "total_orders" else None).cast(t).alias(c) for c, t in kpis.dtypes],
        F.lit(None).cast("string").alias("product_id"),
        F.lit(None).cast("double").alias("total_revenue_by_product"))
    return with_kpis.unionByName(empty_row)


def gold_customer_kpis(customers: DataFrame, as_of: str | None = None) -> DataFrame:
    """Customer count, mean tenure over rows, and the registration period."""
    return customers.agg(
        F.count_distinct("customer_id").alias("total_customers"),
        F.avg(tenure_days("registration_date", as_of)).alias("average_tenure"),
        F.min("registration_date").alias("first_registration_date"),
        F.max("registration_date").alias("latest_registration_date"),
    )


REPORT_AS_OF = "2025-01-01"


def gold_orders_analytics_build_job(spark: SparkSession, folder: str) -> DataFrame:
    gold = gold_orders_analytics(silver_orders_build_job(spark, folder))
    return publish(spark, folder, cluster_by(gold, [GOLD_CLUSTERING["gold_orders_analytics"]]), "gold",
                   "gold_orders_analytics")


def gold_sales_metrics_build_job(spark: SparkSession, folder: str) -> DataFrame:
    gold = gold_sales_metrics(silver_orders_build_job(spark, folder))
    return publish(spark, folder, cluster_by(gold, [GOLD_CLUSTERING["gold_sales_metrics"]]), "gold",
                   "gold_sales_metrics")


def gold_customer_kpis_build_job(spark: SparkSession, folder: str) -> DataFrame:
    return publish(spark, folder, gold_customer_kpis(silver_customers_build_job(spark, folder), REPORT_AS_OF),
                   "gold", "gold_customer_kpis")


# --- SQL checks (DuckDB) ----------------------------------------------------


GOLD_ORDERS_ANALYTICS_SQL = f"""WITH {SILVER_ORDERS_CTE},
k AS (SELECT sum(total_amount) AS total_revenue, sum(quantity)::BIGINT AS total_quantity_sold,
             sum(total_amount) / count(DISTINCT COALESCE(order_id, '<null>'))
               AS average_order_value,
             sum(quantity) / count(DISTINCT COALESCE(order_id, '<null>'))
               AS average_quantity_per_order,
             count(DISTINCT COALESCE(order_id, '<null>')) AS total_orders,
             (count(*)::DECIMAL(19,0) * max(item_count)::DECIMAL(19,0))::DECIMAL(38,0) AS total_items_all_orders,
             avg(shipping_date - order_date) AS average_fulfillment_time
      FROM silver_lines),
s AS (SELECT status, count(*) AS shipment_status_count FROM silver_lines GROUP BY status)
SELECT k.*, s.status, s.shipment_status_count FROM s, k"""

GOLD_SALES_METRICS_SQL = f"""WITH {SILVER_ORDERS_CTE},
k AS (SELECT count(*) * sum(total_amount) AS total_sales,
             count(DISTINCT order_id) AS total_orders,
             count(*) * sum(total_amount) / NULLIF(count(DISTINCT order_id), 0)
               AS average_order_value,
             sum(quantity)::BIGINT AS total_quantity_sold,
             count(*) * max(item_count) / NULLIF(count(DISTINCT order_id), 0)
               AS average_items_per_order,
             100.0 * count(*) FILTER (WHERE status IN ('Shipped', 'Completed'))
               / NULLIF(count(*), 0) AS order_fulfillment_rate,
             avg(CASE WHEN status = 'Shipped' THEN shipping_date - order_date END)
               AS average_shipping_time,
             sum(total_amount) AS t
      FROM silver_lines),
p AS (SELECT Product_id AS product_id, count(*) AS n FROM silver_lines GROUP BY Product_id)
SELECT k.total_sales, k.total_orders, k.average_order_value, k.total_quantity_sold,
       k.average_items_per_order, k.order_fulfillment_rate, k.average_shipping_time,
       p.product_id, p.n * k.t AS total_revenue_by_product
FROM k LEFT JOIN p ON true"""

GOLD_CUSTOMER_KPIS_SQL = f"""WITH {SILVER_CUSTOMERS_CTE}
SELECT count(DISTINCT customer_id) AS total_customers,
       avg(DATE '2025-01-01' - registration_date) AS average_tenure,
       min(registration_date) AS first_registration_date,
       max(registration_date) AS latest_registration_date
FROM silver_cust"""
