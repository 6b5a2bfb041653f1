"""Order reports that count each order once.

All of them start from the order-grain table (one clean row per order, newest
document winning) and, where a region is needed, from the customer-region
table. Aggregations are hash aggregates with map-side combining, so a hot key
(one account placing a large share of the orders) is pre-aggregated in every
task before its single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.expressions import (
    CANONICAL_STATUSES, canonical_status, days_between, is_fulfilled, items_line_sum,
    safe_ratio,
)
from orderlake.plans.customers import CUSTOMER_REGION_CTE, stored_customers
from orderlake.plans.orders import (
    NEWEST_ORDER_DOCS_CTE, ORDER_GRAIN_CTE, ORDER_LINES_CTE, newest_order_documents, order_grain,
    order_lines,
)
from orderlake.sources import tables
from orderlake.sources.store import publish

ORDER_DETAIL_COLUMNS = ["order_id", "customer_id", "order_date", "shipping_date", "status",
                        "total_amount", "item_count", "customer_name", "customer_email",
                        "region"]


def order_details(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders enriched with the customer's name, email and region.

    A left join on the exact customer_id keeps orphans (NULL, padded or
    unknown ids) with NULL customer fields, so the row count equals the
    order count. Both sides are unique per customer_id on the customer side,
    so the join never multiplies orders. Give it stored customers: Spark splits
    a hot customer_id only when that side comes from a shuffle of its own.
    Further columns of the orders are kept at the end.
    """
    cust = customers.select("customer_id", "customer_name",
                            F.col("email").alias("customer_email"), "region")
    more = [c for c in orders.columns if c not in ORDER_DETAIL_COLUMNS]
    return orders.join(cust, ["customer_id"], "left").select(*ORDER_DETAIL_COLUMNS, *more)


def headline_kpis(orders: DataFrame) -> DataFrame:
    """The seven documented KPIs with each order counted once."""
    n = F.count(F.lit(1))
    return orders.agg(
        F.sum("total_amount").alias("total_sales"),
        n.alias("total_orders"),
        safe_ratio(F.sum("total_amount"), n).alias("average_order_value"),
        F.sum("item_count").cast("bigint").alias("total_quantity_sold"),
        F.avg("item_count").alias("average_items_per_order"),
        safe_ratio(F.count_if(is_fulfilled("status")), n, 100.0).alias("order_fulfillment_rate"),
        F.avg(F.when(F.col("status") == "Shipped", days_between("order_date", "shipping_date")))
        .alias("average_shipping_time"),
    )


def sales_by_region(details: DataFrame) -> DataFrame:
    return details.groupBy("region").agg(
        F.sum("total_amount").alias("total_sales"),
        F.count(F.lit(1)).alias("total_orders"),
        safe_ratio(F.sum("total_amount"), F.count(F.lit(1))).alias("average_order_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def sales_share_by_region(details: DataFrame) -> DataFrame:
    """Each region's share of all sales, in percent."""
    regional = sales_by_region(details).select("region", "total_sales")
    grand = regional.agg(F.sum("total_sales")).scalar()
    return regional.withColumn("share_pct", safe_ratio(F.col("total_sales"), grand, 100.0))


def sales_by_customer(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_id").agg(F.sum("total_amount").alias("total_sales"),
                                             F.count(F.lit(1)).alias("total_orders"))


def sales_by_month(orders: DataFrame) -> DataFrame:
    return (orders.groupBy(F.year("order_date").alias("order_year"),
                           F.month("order_date").alias("order_month"))
            .agg(F.sum("total_amount").alias("total_sales"),
                 F.count(F.lit(1)).alias("total_orders")))


def sales_by_year(orders: DataFrame) -> DataFrame:
    return (orders.groupBy(F.year("order_date").alias("order_year"))
            .agg(F.sum("total_amount").alias("total_sales"),
                 F.count(F.lit(1)).alias("total_orders")))


def sales_by_product(lines: DataFrame) -> DataFrame:
    """Revenue per product: quantity * unit_price summed over newest-document lines."""
    return lines.groupBy("product_id").agg(F.sum("line_amount").alias("revenue"))


def basket_size_distribution(orders: DataFrame) -> DataFrame:
    counts = orders.groupBy("item_count").agg(F.count(F.lit(1)).alias("orders"))
    total = counts.agg(F.sum("orders")).scalar()
    return counts.withColumn("share_pct", safe_ratio(F.col("orders"), total, 100.0))


def status_spelling_report(orders: DataFrame) -> DataFrame:
    """Every status spelling with its canonical form and order count."""
    counts = orders.groupBy("status").agg(F.count(F.lit(1)).alias("orders"))
    canon = canonical_status("status")
    return counts.select(
        "status", canon.alias("canonical"),
        F.coalesce((F.col("status") == canon) & canon.isin(*CANONICAL_STATUSES),
                   F.lit(False)).alias("is_canonical"),
        "orders")


def monthly_status_pivot(orders: DataFrame) -> DataFrame:
    """Orders per month, one count column per canonical status plus ``other``.

    Conditional counts in one aggregate, rather than a pivot, so the set of
    columns is fixed and no extra pass is needed to discover status values.
    """
    dated = orders.where(F.col("order_date").isNotNull())
    status = F.col("status")
    counts = [F.count_if(status == s).alias(s.lower()) for s in CANONICAL_STATUSES]
    other = F.count_if(~F.coalesce(status.isin(*CANONICAL_STATUSES), F.lit(False)))
    return (dated.groupBy(F.year("order_date").alias("order_year"),
                          F.month("order_date").alias("order_month"))
            .agg(*counts, other.alias("other")))


def fulfillment_by_month(orders: DataFrame) -> DataFrame:
    dated = orders.where(F.col("order_date").isNotNull())
    n = F.count(F.lit(1))
    fulfilled = F.count_if(is_fulfilled("status"))
    shipped_days = F.when((F.col("status") == "Shipped") & F.col("shipping_date").isNotNull(),
                          days_between("order_date", "shipping_date"))
    return (dated.groupBy(F.year("order_date").alias("order_year"),
                          F.month("order_date").alias("order_month"))
            .agg(n.alias("total_orders"), fulfilled.alias("fulfilled_orders"),
                 safe_ratio(fulfilled, n, 100.0).alias("fulfillment_rate"),
                 F.avg(shipped_days).alias("average_shipping_days")))


def daily_sales(orders: DataFrame) -> DataFrame:
    return (orders.where(F.col("order_date").isNotNull()).groupBy("order_date")
            .agg(F.sum("total_amount").alias("daily_sales"),
                 F.count(F.lit(1)).alias("daily_orders")))


def daily_sales_running_total(orders: DataFrame) -> DataFrame:
    """Daily sales with running totals.

    The per-day table has one row per calendar day, a few thousand rows even
    for decades of orders, so the running window over it runs in one task
    on data whose size is bounded by the calendar, not by the order count.
    """
    days = daily_sales(orders)
    upto = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("order_date", "daily_sales", "daily_orders",
                       F.sum("daily_sales").over(upto).alias("running_sales"),
                       F.sum("daily_orders").over(upto).cast("bigint").alias("running_orders"))


def rolling_7day_sales(orders: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day sales per order day (a day-range window)."""
    days = daily_sales(orders).withColumn("_day", F.unix_date("order_date"))
    last7 = Window.orderBy("_day").rangeBetween(-6, 0)
    sales = F.sum("daily_sales").over(last7)
    return days.select("order_date", sales.alias("sales_7d"),
                       F.sum("daily_orders").over(last7).cast("bigint").alias("orders_7d"),
                       (sales / F.lit(7.0)).alias("avg_daily_sales_7d"))


def sales_cube_status_region(details: DataFrame) -> DataFrame:
    """Sales by status and region with all subtotals (a cube)."""
    return (details.cube("status", "region")
            .agg(F.grouping_id().cast("int").alias("grouping_id"),
                 F.sum("total_amount").alias("total_sales"),
                 F.count(F.lit(1)).alias("total_orders"))
            .select("status", "region", "grouping_id", "total_sales", "total_orders"))


def sales_rollup_region_month(details: DataFrame) -> DataFrame:
    """Sales rolled up from region, year and month to a grand total."""
    dated = details.where(F.col("order_date").isNotNull()).select(
        "region", F.year("order_date").alias("order_year"),
        F.month("order_date").alias("order_month"), "total_amount")
    return (dated.rollup("region", "order_year", "order_month")
            .agg(F.grouping_id().alias("_gid"),
                 F.sum("total_amount").alias("total_sales"),
                 F.count(F.lit(1)).alias("total_orders"))
            .select("region", "order_year", "order_month",
                    # grouping_id bits: region 4, year 2, month 1 -> 0, 1, 3, 7
                    F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1)
                    .when(F.col("_gid") == 3, 2).otherwise(3).cast("int").alias("level"),
                    "total_sales", "total_orders"))


def stratified_order_sample(orders: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """A seeded sample of about ``fraction`` of the orders in every status.

    Each order is kept independently with probability ``fraction`` decided by
    a hash of its order_id and the seed, so the sample does not depend on
    partitioning or task retries, and every stratum is sampled at the same
    rate without collecting the strata.
    """
    bits = F.xxhash64(F.col("order_id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
    u = bits.cast("double") / F.lit(float(1 << 53))
    return orders.where(u < F.lit(fraction))


def order_amount_mismatch(docs: DataFrame) -> DataFrame:
    """Orders whose charged total differs from the sum of their lines by over 0.005."""
    newest = newest_order_documents(docs, ["_id", "total_amount", "item_quantities",
                                           "item_unit_prices"])
    with_sum = newest.select("order_id", "total_amount",
                             items_line_sum().alias("line_sum"))
    t = F.col("total_amount")
    return (with_sum.where(t.isNotNull() & ~F.isnan(t)
                           & (F.abs(t - F.col("line_sum")) > F.lit(0.005)))
            .select("order_id", "total_amount", "line_sum",
                    (t - F.col("line_sum")).alias("difference")))


# --- jobs over a source folder --------------------------------------------

def _grain(spark, folder):
    return order_grain(tables.order_docs(spark, folder))


def _details(spark, folder):
    return order_details(_grain(spark, folder), stored_customers(spark, folder))


def order_details_job(spark: SparkSession, folder: str) -> DataFrame:
    return publish(spark, folder, _details(spark, folder), "gold", "orders_analytics")


def headline_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    return headline_kpis(_grain(spark, folder))


def sales_by_region_job(spark: SparkSession, folder: str) -> DataFrame:
    return publish(spark, folder, sales_by_region(_details(spark, folder)), "gold", "sales_by_region")


def sales_share_by_region_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_share_by_region(_details(spark, folder))


def sales_by_customer_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_by_customer(_grain(spark, folder))


def sales_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_by_month(_grain(spark, folder))


def sales_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_by_year(_grain(spark, folder))


def sales_by_product_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_by_product(order_lines(tables.order_docs(spark, folder)))


def basket_size_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    return basket_size_distribution(_grain(spark, folder))


def status_spelling_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return status_spelling_report(_grain(spark, folder))


def monthly_status_pivot_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_status_pivot(_grain(spark, folder))


def fulfillment_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return fulfillment_by_month(_grain(spark, folder))


def daily_sales_running_total_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_sales_running_total(_grain(spark, folder))


def rolling_7day_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_7day_sales(_grain(spark, folder))


def sales_cube_status_region_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_cube_status_region(_details(spark, folder))


def sales_rollup_region_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_rollup_region_month(_details(spark, folder))


def stratified_order_sample_job(spark: SparkSession, folder: str) -> DataFrame:
    return stratified_order_sample(_grain(spark, folder))


def order_amount_mismatch_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_amount_mismatch(tables.order_docs(spark, folder))


# --- SQL checks (DuckDB) ----------------------------------------------------


DETAILS_CTE = ORDER_GRAIN_CTE + ",\n" + CUSTOMER_REGION_CTE + """,
details AS (
  SELECT g.order_id, g.customer_id, g.order_date, g.shipping_date, g.status, g.total_amount,
         g.item_count, c.customer_name, c.email AS customer_email, c.region
  FROM grain g LEFT JOIN cust c ON g.customer_id = c.customer_id
)"""

ORDER_DETAILS_SQL = f"WITH {DETAILS_CTE} SELECT * FROM details"

HEADLINE_KPIS_SQL = f"""WITH {ORDER_GRAIN_CTE}
SELECT sum(total_amount) AS total_sales, count(*) AS total_orders,
       sum(total_amount) / NULLIF(count(*), 0) AS average_order_value,
       sum(item_count)::BIGINT AS total_quantity_sold,
       avg(item_count) AS average_items_per_order,
       100.0 * count(*) FILTER (WHERE status IN ('Shipped', 'Completed')) / NULLIF(count(*), 0)
         AS order_fulfillment_rate,
       avg(CASE WHEN status = 'Shipped' THEN shipping_date - order_date END)
         AS average_shipping_time
FROM grain"""

SALES_BY_REGION_SQL = f"""WITH {DETAILS_CTE}
SELECT region, sum(total_amount) AS total_sales, count(*) AS total_orders,
       sum(total_amount) / count(*) AS average_order_value,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM details GROUP BY region"""

SALES_SHARE_BY_REGION_SQL = f"""WITH {DETAILS_CTE},
r AS (SELECT region, sum(total_amount) AS total_sales FROM details GROUP BY region)
SELECT region, total_sales,
       100.0 * total_sales / NULLIF(sum(total_sales) OVER (), 0) AS share_pct
FROM r"""

SALES_BY_CUSTOMER_SQL = f"""WITH {ORDER_GRAIN_CTE}
SELECT customer_id, sum(total_amount) AS total_sales, count(*) AS total_orders
FROM grain GROUP BY customer_id"""

SALES_BY_MONTH_SQL = f"""WITH {ORDER_GRAIN_CTE}
SELECT year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
       sum(total_amount) AS total_sales, count(*) AS total_orders
FROM grain GROUP BY ALL"""

SALES_BY_YEAR_SQL = f"""WITH {ORDER_GRAIN_CTE}
SELECT year(order_date)::INT AS order_year, sum(total_amount) AS total_sales,
       count(*) AS total_orders
FROM grain GROUP BY ALL"""

SALES_BY_PRODUCT_SQL = f"""WITH {ORDER_LINES_CTE}
SELECT product_id, sum(line_amount) AS revenue FROM lines GROUP BY product_id"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""WITH {ORDER_GRAIN_CTE}
SELECT item_count, count(*) AS orders,
       100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM grain GROUP BY item_count"""

STATUS_SPELLING_REPORT_SQL = f"""WITH {ORDER_GRAIN_CTE},
s AS (SELECT status, count(*) AS orders FROM grain GROUP BY status),
c AS (SELECT status, orders,
             upper(substr(trim(status), 1, 1)) || lower(substr(trim(status), 2)) AS canonical
      FROM s)
SELECT status, canonical,
       COALESCE(status = canonical
                AND canonical IN ('Completed', 'Shipped', 'Pending', 'Processing', 'Cancelled'),
                false) AS is_canonical,
       orders
FROM c"""

MONTHLY_STATUS_PIVOT_SQL = f"""WITH {ORDER_GRAIN_CTE}
SELECT year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
       count(*) FILTER (WHERE status = 'Completed') AS completed,
       count(*) FILTER (WHERE status = 'Shipped') AS shipped,
       count(*) FILTER (WHERE status = 'Pending') AS pending,
       count(*) FILTER (WHERE status = 'Processing') AS processing,
       count(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN
                        ('Completed', 'Shipped', 'Pending', 'Processing', 'Cancelled')) AS other
FROM grain WHERE order_date IS NOT NULL GROUP BY ALL"""

FULFILLMENT_BY_MONTH_SQL = f"""WITH {ORDER_GRAIN_CTE}
SELECT year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
       count(*) AS total_orders,
       count(*) FILTER (WHERE status IN ('Shipped', 'Completed')) AS fulfilled_orders,
       100.0 * count(*) FILTER (WHERE status IN ('Shipped', 'Completed')) / count(*)
         AS fulfillment_rate,
       avg(CASE WHEN status = 'Shipped' AND shipping_date IS NOT NULL
                THEN shipping_date - order_date END) AS average_shipping_days
FROM grain WHERE order_date IS NOT NULL GROUP BY ALL"""

DAILY_SALES_RUNNING_TOTAL_SQL = f"""WITH {ORDER_GRAIN_CTE},
d AS (SELECT order_date, sum(total_amount) AS daily_sales, count(*) AS daily_orders
      FROM grain WHERE order_date IS NOT NULL GROUP BY order_date)
SELECT order_date, daily_sales, daily_orders,
       sum(daily_sales) OVER (ORDER BY order_date) AS running_sales,
       sum(daily_orders) OVER (ORDER BY order_date)::BIGINT AS running_orders
FROM d"""

ROLLING_7DAY_SALES_SQL = f"""WITH {ORDER_GRAIN_CTE},
d AS (SELECT order_date, sum(total_amount) AS daily_sales, count(*) AS daily_orders
      FROM grain WHERE order_date IS NOT NULL GROUP BY order_date)
SELECT a.order_date, sum(b.daily_sales) AS sales_7d, sum(b.daily_orders)::BIGINT AS orders_7d,
       sum(b.daily_sales) / 7.0 AS avg_daily_sales_7d
FROM d a JOIN d b ON b.order_date BETWEEN a.order_date - 6 AND a.order_date
GROUP BY a.order_date"""

SALES_CUBE_STATUS_REGION_SQL = f"""WITH {DETAILS_CTE}
SELECT status, region, grouping(status, region)::INT AS grouping_id,
       sum(total_amount) AS total_sales, count(*) AS total_orders
FROM details GROUP BY CUBE (status, region)"""

SALES_ROLLUP_REGION_MONTH_SQL = f"""WITH {DETAILS_CTE},
d AS (SELECT region, year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
             total_amount FROM details WHERE order_date IS NOT NULL)
SELECT region, order_year, order_month,
       CASE grouping(region, order_year, order_month) WHEN 0 THEN 0 WHEN 1 THEN 1
            WHEN 3 THEN 2 ELSE 3 END AS level,
       sum(total_amount) AS total_sales, count(*) AS total_orders
FROM d GROUP BY ROLLUP (region, order_year, order_month)"""

ORDER_AMOUNT_MISMATCH_SQL = f"""WITH {NEWEST_ORDER_DOCS_CTE},
s AS (SELECT order_id, total_amount,
             COALESCE(list_sum(list_transform(range(1, len(item_quantities) + 1),
                      lambda i: COALESCE(item_quantities[i], 0) * COALESCE(item_unit_prices[i], 0.0))),
                      0.0) AS line_sum
      FROM newest)
SELECT order_id, total_amount, line_sum, total_amount - line_sum AS difference
FROM s WHERE total_amount IS NOT NULL AND NOT isnan(total_amount)
  AND abs(total_amount - line_sum) > 0.005"""
