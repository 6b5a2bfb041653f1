"""Validation of raw order documents: those that break a rule go to quarantine with all their reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.expressions import CANONICAL_STATUSES, strict_date
from orderlake.operators.clean import items_array
from orderlake.sources import tables
from orderlake.sources.store import lake


def _blank(column: str) -> Column:
    return F.col(column).isNull() | (F.col(column) == "")


def broken_rules() -> Column:
    """The sorted codes of the rules that a document breaks; an empty array if none."""
    ordered, shipped, total = strict_date("order_date"), strict_date("shipping_date"), F.col("total_amount")
    no_items = F.size(items_array()) < 1
    bad_item = F.exists(items_array(), lambda x: (
        x["product_id"].isNull() | x["unit_price"].isNull() | x["quantity"].isNull() | (x["quantity"] <= 0)))
    rules = {
        "bad_item": bad_item,
        "bad_order_date": ordered.isNull(),
        "bad_shipping_date": F.col("shipping_date").isNotNull() & shipped.isNull(),
        "bad_status": F.col("status").isNull() | ~F.col("status").isin(*CANONICAL_STATUSES),
        "bad_total": total.isNull() | F.isnan(total) | (total < 0),
        "missing_customer_id": _blank("customer_id"),
        "missing_order_id": _blank("order_id"),
        "no_items": no_items,
        "ships_before_order": shipped < ordered,
    }
    return F.array_compact(F.array(*[F.when(broken, F.lit(code)) for code, broken in rules.items()]))


def validate_orders(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(documents that keep all rules, unchanged; the others once each as oid, order_id, reasons)."""
    checked = docs.withColumn("_reasons", broken_rules())
    good = checked.where(F.size("_reasons") == 0).drop("_reasons")
    bad = (checked.where(F.size("_reasons") > 0)
           .select(F.col("_id").alias("oid"), "order_id", F.col("_reasons").alias("reasons"))
           .dropDuplicates(["oid"]))
    return good, bad


def order_validation_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the failing documents to quarantine and the others to a table of valid orders."""
    good, bad = validate_orders(tables.order_docs(spark, folder))
    store = lake(spark, folder)
    store.write(good, "bronze", "valid_orders")
    store.write(bad, "quarantine", "orders")
    return store.read("quarantine", "orders")


ORDER_VALIDATION_SQL = """
WITH typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(order_date, '%Y-%m-%d')::DATE END AS ordered,
         CASE WHEN regexp_full_match(shipping_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(shipping_date, '%Y-%m-%d')::DATE END AS shipped,
         coalesce(len(item_product_ids), 0) = 0 AND coalesce(len(item_quantities), 0) = 0
           AND coalesce(len(item_unit_prices), 0) = 0 AS empty
  FROM order_docs
), broken AS (
  SELECT _id, order_id, 'bad_item' AS reason FROM typed
  WHERE NOT empty AND (len(list_filter(item_product_ids, lambda x: x IS NULL)) > 0
                       OR len(list_filter(item_unit_prices, lambda x: x IS NULL)) > 0
                       OR len(list_filter(item_quantities, lambda x: x IS NULL OR x <= 0)) > 0)
  UNION SELECT _id, order_id, 'bad_order_date' FROM typed WHERE ordered IS NULL
  UNION SELECT _id, order_id, 'bad_shipping_date' FROM typed WHERE shipping_date IS NOT NULL AND shipped IS NULL
  UNION SELECT _id, order_id, 'bad_status' FROM typed
  WHERE status IS NULL OR status NOT IN ('Completed', 'Shipped', 'Pending', 'Processing', 'Cancelled')
  UNION SELECT _id, order_id, 'bad_total' FROM typed
  WHERE total_amount IS NULL OR isnan(total_amount) OR total_amount < 0
  UNION SELECT _id, order_id, 'missing_customer_id' FROM typed WHERE coalesce(customer_id, '') = ''
  UNION SELECT _id, order_id, 'missing_order_id' FROM typed WHERE coalesce(order_id, '') = ''
  UNION SELECT _id, order_id, 'no_items' FROM typed WHERE empty
  UNION SELECT _id, order_id, 'ships_before_order' FROM typed WHERE shipped < ordered
)
SELECT _id AS oid, order_id, list(reason ORDER BY reason) AS reasons
FROM broken GROUP BY _id, order_id
"""
