"""Silver layer: flattened, typed and deduplicated copies of bronze.

These follow the established line-level rules exactly, including their quirks:
``item_count`` is the whole table's quantity taken before deduplication, and
``_id`` is dropped before rows are deduplicated, so reloads collapse while
differing versions of one order both stay. The order-grain tables in
:mod:`orderlake.plans.orders` give the per-order reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.expressions import full_name
from orderlake.operators.clean import cast_dates, dedup_rows, explode_items, fill_numeric_nulls
from orderlake.sources import tables
from orderlake.sources.store import publish

SILVER_ORDER_COLUMNS = ["order_id", "customer_id", "Product_id", "quantity", "unit_price",
                        "order_date", "shipping_date", "status", "total_amount", "item_count"]
SILVER_CUSTOMER_COLUMNS = ["customer_id", "email", "first_name", "last_name", "phone",
                           "street", "city", "state", "zip", "registration_date"]


def silver_orders(bronze: DataFrame) -> DataFrame:
    """One row per distinct order line.

    Items are exploded (NULL or empty lists give no rows), dates typed, NULL
    and NaN numbers become 0, the table-wide quantity total is attached as
    ``item_count``, and duplicate rows are dropped. Equal lines agree in their
    order's fields, so documents are brought together by these before their
    items are exploded: whole documents move, which are far smaller than their
    lines, and duplicates are then found in place. The total is a scalar
    subquery, so no row leaves its partition for it (a window over the whole
    table would gather every row in one task).
    """
    total_quantity = (explode_items(bronze, []).agg(F.sum("quantity").cast("bigint")).scalar())
    header = ["order_id", "customer_id", "order_date", "shipping_date", "status"]
    orders = fill_numeric_nulls(cast_dates(bronze, ["order_date", "shipping_date"]).select(
        *header, "total_amount", "item_product_ids", "item_quantities", "item_unit_prices"), 0)
    lines = explode_items(orders.repartition(*header), [*header, "total_amount"])
    lines = lines.withColumnRenamed("product_id", "Product_id").withColumn(
        "item_count", F.coalesce(total_quantity, F.lit(0).cast("bigint")))
    lines = lines.na.fill(0, ["quantity", "unit_price"])
    return dedup_rows(lines.select(*SILVER_ORDER_COLUMNS))


def silver_customers(bronze: DataFrame) -> DataFrame:
    """One row per distinct customer record, address lifted, registration typed."""
    flat = bronze.select("customer_id", "email", "first_name", "last_name", "phone",
                         F.col("address_street").alias("street"),
                         F.col("address_city").alias("city"),
                         F.col("address_state").alias("state"),
                         F.col("address_zip").alias("zip"),
                         "registration_date")
    flat = cast_dates(flat, ["registration_date"])
    return dedup_rows(fill_numeric_nulls(flat, 0))


def silver_customer_orders(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Order lines joined to customer rows on the exact customer_id.

    An inner join: lines with NULL or unknown ids drop out, and a customer
    with two distinct rows doubles that customer's lines. The customer side
    is far smaller than the lines; Spark broadcasts it when its size estimate
    allows and shuffles both sides otherwise.
    """
    joined = lines.join(customers, ["customer_id"], "inner")
    return joined.withColumn("Customer_name", full_name("first_name", "last_name"))


def silver_orders_build_job(spark: SparkSession, folder: str) -> DataFrame:
    return publish(spark, folder, silver_orders(tables.order_docs(spark, folder)), "silver", "silver_orders")


def silver_customers_build_job(spark: SparkSession, folder: str) -> DataFrame:
    return publish(spark, folder, silver_customers(tables.customer_docs(spark, folder)), "silver",
                   "silver_customers")


def silver_customer_orders_build_job(spark: SparkSession, folder: str) -> DataFrame:
    joined = silver_customer_orders(silver_orders_build_job(spark, folder),
                                    silver_customers_build_job(spark, folder))
    return publish(spark, folder, joined, "silver", "silver_customer_orders")


# --- SQL checks (DuckDB) ----------------------------------------------------

def _strict(column: str) -> str:
    return (f"CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({column}, '%Y-%m-%d')::DATE END")


SILVER_ORDERS_CTE = f"""exploded AS (
  SELECT order_id, customer_id, item_product_ids[i] AS Product_id,
         item_quantities[i] AS quantity, item_unit_prices[i] AS unit_price,
         {_strict('order_date')} AS order_date, {_strict('shipping_date')} AS shipping_date,
         status, total_amount
  FROM order_docs, LATERAL (SELECT unnest(range(1, greatest(COALESCE(len(item_product_ids), 0), COALESCE(len(item_quantities), 0), COALESCE(len(item_unit_prices), 0)) + 1)) AS i)
),
silver_lines AS (
  SELECT DISTINCT order_id, customer_id, Product_id,
         COALESCE(quantity, 0) AS quantity,
         CASE WHEN unit_price IS NULL OR isnan(unit_price) THEN 0.0 ELSE unit_price END
           AS unit_price,
         order_date, shipping_date, status,
         CASE WHEN total_amount IS NULL OR isnan(total_amount) THEN 0.0 ELSE total_amount END
           AS total_amount,
         COALESCE((SELECT sum(quantity) FROM exploded), 0)::BIGINT AS item_count
  FROM exploded
)"""

SILVER_ORDERS_SQL = f"WITH {SILVER_ORDERS_CTE} SELECT * FROM silver_lines"

SILVER_CUSTOMERS_CTE = f"""silver_cust AS (
  SELECT DISTINCT customer_id, email, first_name, last_name, phone,
         address_street AS street, address_city AS city, address_state AS state,
         address_zip AS zip, {_strict('registration_date')} AS registration_date
  FROM customer_docs
)"""

SILVER_CUSTOMERS_SQL = f"WITH {SILVER_CUSTOMERS_CTE} SELECT * FROM silver_cust"

SILVER_CUSTOMER_ORDERS_SQL = f"""WITH {SILVER_ORDERS_CTE}, {SILVER_CUSTOMERS_CTE}
SELECT o.customer_id, o.order_id, o.Product_id, o.quantity, o.unit_price, o.order_date,
       o.shipping_date, o.status, o.total_amount, o.item_count, c.email, c.first_name,
       c.last_name, c.phone, c.street, c.city, c.state, c.zip, c.registration_date,
       concat_ws(' ', c.first_name, c.last_name) AS Customer_name
FROM silver_lines o JOIN silver_cust c ON o.customer_id = c.customer_id"""
