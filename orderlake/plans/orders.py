"""Order-grain tables: one clean row per order, and the line-level fact table.

The documents of one order_id (earlier versions, reloads, copies) are reduced
to the one with the greatest ``_id`` without exploding the items, so orders
without items survive and totals are counted once per order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.expressions import items_quantity_sum, strict_date, zero_if_missing
from orderlake.operators.clean import explode_items
from orderlake.operators.latest import newest_per_key
from orderlake.sources import tables
from orderlake.sources.store import publish

ORDER_GRAIN_COLUMNS = ["order_id", "customer_id", "order_date", "shipping_date", "status",
                       "total_amount", "item_count"]


def newest_order_documents(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One raw document per non-NULL order_id, the greatest ``_id`` winning.

    ``columns`` limits the carried fields so the scan reads only what the
    caller needs.
    """
    return newest_per_key(docs, "order_id", "_id", columns)


def clean_order_columns() -> list[Column]:
    """The order-grain columns of an order document."""
    return [
        F.col("order_id"), F.col("customer_id"),
        strict_date("order_date").alias("order_date"),
        strict_date("shipping_date").alias("shipping_date"),
        F.col("status"),
        zero_if_missing("total_amount").alias("total_amount"),
        items_quantity_sum("item_quantities").alias("item_count"),
    ]


def order_grain(docs: DataFrame) -> DataFrame:
    """One clean row per order.

    Dates are typed strictly, a NULL or NaN total becomes 0, and item_count
    is the order's own summed quantity (NULL quantities, elements or lists
    add 0; negative quantities count as given). The per-document values are
    derived before the newest document is chosen, so the shuffle carries a
    count instead of the quantity list.
    """
    derived = docs.select("_id", *clean_order_columns())
    return newest_order_documents(derived).select(*ORDER_GRAIN_COLUMNS)


def order_lines(docs: DataFrame) -> DataFrame:
    """Line-level facts from each order's newest document.

    One row per item element, NULL and repeated elements included, with its
    1-based position; line_amount is quantity * unit_price with NULL parts 0.
    """
    newest = newest_order_documents(
        docs, ["_id", "customer_id", "order_date", "status", "item_product_ids",
               "item_quantities", "item_unit_prices"])
    lines = explode_items(newest.withColumn("order_date", strict_date("order_date")),
                          ["order_id", "customer_id", "order_date", "status"],
                          with_position=True)
    amount = (F.coalesce(F.col("quantity"), F.lit(0)).cast("double")
              * F.coalesce(F.col("unit_price"), F.lit(0.0)))
    return lines.select("order_id", "line_no", "product_id", "quantity", "unit_price",
                        amount.alias("line_amount"), "customer_id", "order_date", "status")


def order_grain_table_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_grain(tables.order_docs(spark, folder))


def order_lines_fact_job(spark: SparkSession, folder: str) -> DataFrame:
    return publish(spark, folder, order_lines(tables.order_docs(spark, folder)), "silver", "order_lines")


# --- SQL checks (DuckDB, over the raw collections as views) ----------------

# The newest document per non-NULL order_id.
NEWEST_ORDER_DOCS_CTE = """newest AS (
  SELECT * FROM order_docs WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _id DESC) = 1
)"""


def strict_date_sql(column: str) -> str:
    """SQL text typing a yyyy-MM-dd column strictly (NULL otherwise)."""
    return (f"CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({column}, '%Y-%m-%d')::DATE END")


ORDER_GRAIN_CTE = NEWEST_ORDER_DOCS_CTE + f""",
grain AS (
  SELECT order_id, customer_id,
         {strict_date_sql('order_date')} AS order_date,
         {strict_date_sql('shipping_date')} AS shipping_date,
         status,
         CASE WHEN total_amount IS NULL OR isnan(total_amount) THEN 0.0
              ELSE total_amount END AS total_amount,
         COALESCE(list_sum(list_transform(item_quantities,
                  lambda q: COALESCE(q, 0)::BIGINT)), 0)::BIGINT AS item_count
  FROM newest
)"""

ORDER_GRAIN_SQL = f"WITH {ORDER_GRAIN_CTE} SELECT * FROM grain"

# Lines of the newest documents (needs the ``newest`` CTE).
LINES_OF_NEWEST_CTE = f"""lines AS (
  SELECT order_id, i::INT AS line_no, item_product_ids[i] AS product_id,
         item_quantities[i] AS quantity, item_unit_prices[i] AS unit_price,
         COALESCE(item_quantities[i], 0) * COALESCE(item_unit_prices[i], 0.0) AS line_amount,
         customer_id, {strict_date_sql('order_date')} AS order_date, status
  FROM newest, LATERAL (SELECT unnest(range(1, greatest(COALESCE(len(item_product_ids), 0), COALESCE(len(item_quantities), 0), COALESCE(len(item_unit_prices), 0)) + 1)) AS i)
)"""

ORDER_LINES_CTE = NEWEST_ORDER_DOCS_CTE + ",\n" + LINES_OF_NEWEST_CTE

ORDER_LINES_SQL = f"WITH {ORDER_LINES_CTE} SELECT * FROM lines"
