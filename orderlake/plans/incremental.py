"""Monthly sales kept current as export documents are merged into the bronze orders.

Applying a batch of documents

1. finds the orders whose newest document changes, and the months that touches,
   before and after the change;
2. merges the batch into bronze (greatest oid per order_id); and
3. recomputes only those months; the rows of all others are carried over.

The stored months name the copy of bronze that they belong to. Where that is not
the current one, as after a stop between steps 2 and 3 or when another job has
loaded or merged orders, they are computed anew. A batch that bronze holds
already changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.expressions import strict_date
from orderlake.operators.latest import newest_per_key
from orderlake.plans.exports import export_documents, landed_orders, merge_into_bronze
from orderlake.plans.orders import order_grain
from orderlake.plans.reports import sales_by_month
from orderlake.session import saved
from orderlake.sources import tables
from orderlake.sources.store import TableStore

ORDERS, MONTHS = "bronze_orders", "sales_by_month"


def _month(column: str, prefix: str) -> list[Column]:
    date = strict_date(column)
    return [F.year(date).alias(f"{prefix}order_year"), F.month(date).alias(f"{prefix}order_month")]


class IncrementalMonthlySales:
    """Keeps the monthly sales of a store's bronze orders."""

    def __init__(self, store: TableStore):
        self.store = store

    def _publish(self, months: DataFrame) -> None:
        self.store.write(months.withColumn("bronze_copy", F.lit(self.store.path("bronze", ORDERS))), "gold", MONTHS)

    def refresh(self) -> None:
        """Compute all months, unless those stored belong to the current bronze orders."""
        if self.store.exists("gold", MONTHS):
            copy = self.store.read("gold", MONTHS).select("bronze_copy").first()
            if copy and copy[0] == self.store.path("bronze", ORDERS):
                return
        self._publish(sales_by_month(order_grain(self.store.read("bronze", ORDERS))))

    def apply(self, batch: DataFrame) -> None:
        """Merge a batch into bronze and bring the months it touches up to date."""
        self.refresh()
        current, months = self.store.read("bronze", ORDERS), self.current()
        after = newest_per_key(batch, "order_id", "_id", ["_id", "order_date"]).select(
            "order_id", "_id", *_month("order_date", ""))
        before = (newest_per_key(current.join(after.select("order_id"), "order_id", "left_semi"),
                                 "order_id", "_id", ["_id", "order_date"])
                  .select("order_id", F.lit(True).alias("_known"), F.col("_id").alias("_old_id"),
                          *_month("order_date", "_old_")))
        newer = F.col("_id").isNotNull() & (F.col("_old_id").isNull() | (F.col("_id") > F.col("_old_id")))
        changed = saved(after.join(before, "order_id", "left")
                        .where(F.col("_known").isNull() | newer))
        if changed.isEmpty():
            return
        touched = saved(changed.select("order_year", "order_month").union(
            changed.where("_known").select("_old_order_year", "_old_order_month")).distinct())
        merge_into_bronze(self.store, batch)
        new = sales_by_month(order_grain(self.store.read("bronze", ORDERS)))
        same = F.col("o.order_year").eqNullSafe(F.col("t.order_year")) \
            & F.col("o.order_month").eqNullSafe(F.col("t.order_month"))
        self._publish(months.alias("o").join(touched.alias("t"), same, "left_anti")
                      .unionByName(new.alias("o").join(touched.alias("t"), same, "left_semi")))

    def current(self) -> DataFrame:
        return self.store.read("gold", MONTHS).drop("bronze_copy")


def sales_by_month_incremental_job(spark: SparkSession, folder: str) -> DataFrame:
    job = IncrementalMonthlySales(landed_orders(spark, folder))
    job.apply(export_documents(tables.export_lines(spark, folder)))
    return job.current()
