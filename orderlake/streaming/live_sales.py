"""Sales by region kept current from the change feed, with every table on the way.

Each micro-batch passes through the layers:

1. events that have not landed yet go to the bronze change table;
2. the current orders take each order's last event;
3. the order details get a new version of every order that really changed, and
   its row says what the version before it counted for;
4. the regional sales take the old values back and add the new ones, by region
   and order date, so first and last dates stay right when orders leave.

Only the orders of a batch are joined and only its regions and dates written. A
batch that runs again after a stop finds the state before it and replaces what it
wrote. Every ``COMPACT_EVERY`` batches the earlier ones are merged into the base
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.expressions import safe_ratio
from orderlake.operators.latest import newest_per_key
from orderlake.plans.customers import CUSTOMER_REGION_CTE, stored_customers
from orderlake.plans.orders import clean_order_columns, order_grain
from orderlake.plans.reports import ORDER_DETAIL_COLUMNS, order_details
from orderlake.sources import tables
from orderlake.sources.store import TableStore, lake
from orderlake.streaming.change_feed import land_change_feed
from orderlake.streaming.current_orders import CURRENT_ORDERS_CTE, DOC_FIELDS, CurrentOrdersSync
from orderlake.streaming.sinks import BATCH_COLUMN, has_batches, read_batches, write_batch

COMPACT_EVERY = 100
VERSION = ["last_cluster_time", "last_change_id"]
DETAIL_STATE = ORDER_DETAIL_COLUMNS + VERSION + ["deleted"]
DAY_KEY = ["region", "order_date"]


def regional_sales(days: DataFrame) -> DataFrame:
    """Sales by region from sums by region and order date."""
    return (days.where("orders != 0").groupBy("region")
            .agg(F.sum("sales").alias("total_sales"), F.sum("orders").alias("total_orders"),
                 safe_ratio(F.sum("sales"), F.sum("orders")).alias("average_order_value"),
                 F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date")))


class LiveSales:
    """Maintains current orders, order details and regional sales under a store's root."""

    def __init__(self, spark: SparkSession, root: str, customers: DataFrame):
        self.spark, self.customers = spark, customers
        self.store = TableStore(spark, root)
        self.orders = CurrentOrdersSync(spark, root)
        self.root = self.store.root

    def initialize(self, snapshot_docs: DataFrame) -> None:
        """Start from the snapshot, unless an earlier run has."""
        if self.store.exists("state", "sales_days"):
            return
        self.orders.initialize(snapshot_docs)
        self.store.write(
            order_details(order_grain(snapshot_docs), self.customers)
            .select("*", F.lit(None).cast("timestamp").alias(VERSION[0]), F.lit(None).cast("long").alias(VERSION[1]),
                    F.lit(False).alias("deleted"), F.lit(-1).cast("long").alias("through_batch")),
            "state", "order_details")
        days = (self.store.read("state", "order_details").groupBy(*DAY_KEY)
                .agg(F.sum("total_amount").alias("sales"), F.count("*").alias("orders")))
        self.store.write(days.withColumn("through_batch", F.lit(-1).cast("long")), "state", "sales_days")

    def _with_changes(self, name: str, columns: list[str], before: int | None = None) -> DataFrame:
        """A base table and the rows of later batches, up to the one ``before``."""
        base, changes = self.store.read("state", name), f"{self.root}/changes/{name}"
        if not has_batches(self.spark, changes):
            return base.select(*columns)
        through = base.agg(F.coalesce(F.max("through_batch"), F.lit(-1))).first()[0]
        later = read_batches(self.spark, changes).where(F.col(BATCH_COLUMN) > through)
        if before is not None:
            later = later.where(F.col(BATCH_COLUMN) < before)
        return base.select(*columns).unionByName(later.select(*columns))

    def _details(self, before: int | None = None) -> DataFrame:
        state = self._with_changes("order_details", DETAIL_STATE, before)
        return newest_per_key(state.withColumn("_v", F.struct(*VERSION)), "order_id", "_v",
                              DETAIL_STATE[1:]).select(*DETAIL_STATE)

    def _days(self, before: int | None = None) -> DataFrame:
        return (self._with_changes("sales_days", [*DAY_KEY, "sales", "orders"], before).groupBy(*DAY_KEY)
                .agg(F.sum("sales").alias("sales"), F.sum("orders").alias("orders")))

    def order_details(self) -> DataFrame:
        """The details of all current orders."""
        return self._details().where(~F.col("deleted")).select(*ORDER_DETAIL_COLUMNS)

    def compact(self, batch_id: int) -> None:
        """Merge all batches before this one, which are complete, into the base tables."""
        for name, rows in (("order_details", self._details(batch_id)), ("sales_days", self._days(batch_id))):
            self.store.write(rows.withColumn("through_batch", F.lit(batch_id - 1).cast("long")), "state", name)

    def apply(self, events: DataFrame, batch_id: int) -> None:
        """Take the newly landed events of one micro-batch through all layers."""
        if batch_id and batch_id % COMPACT_EVERY == 0:
            self.compact(batch_id)
        self.orders.apply(events, batch_id)

        version = F.struct(F.col("cluster_time").alias("t"), F.col("change_id").alias("c"))
        last = newest_per_key(events.withColumn("_v", version), "order_id", "_v",
                              ["op", "change_id", "cluster_time"] + [f"doc_{f}" for f in DOC_FIELDS])
        docs = last.select("order_id", "op", "cluster_time", "change_id",
                           *[F.col(f"doc_{f}").alias(f) for f in DOC_FIELDS])
        new = order_details(docs.select(
            *clean_order_columns(), F.col("cluster_time").alias(VERSION[0]), F.col("change_id").alias(VERSION[1]),
            (F.col("op") == "delete").alias("deleted")), self.customers)
        old = (self._details(batch_id).join(new.select("order_id"), "order_id", "left_semi")
               .select("order_id", F.struct(*DETAIL_STATE[1:]).alias("old")))
        newer = F.col("old").isNull() | (F.struct(*VERSION) > F.struct(*[f"old.{c}" for c in VERSION]))
        write_batch(new.join(old, "order_id", "left").where(newer), f"{self.root}/changes/order_details", batch_id)

        changed = self.spark.read.schema(new.schema.add("old", old.schema["old"].dataType)).parquet(
            f"{self.root}/changes/order_details/{BATCH_COLUMN}={batch_id}")
        added = changed.where(~F.col("deleted")).select(*DAY_KEY, F.col("total_amount").alias("sales"),
                                                        F.lit(1).alias("orders"))
        taken = changed.where(~F.col("old.deleted")).select("old.region", "old.order_date", -F.col("old.total_amount"),
                                                            F.lit(-1))
        write_batch(added.union(taken).groupBy(*DAY_KEY).agg(F.sum("sales").alias("sales"), F.sum("orders").alias("orders")),
                    f"{self.root}/changes/sales_days", batch_id)
        self.publish()

    def publish(self) -> None:
        """Replace the regional sales table by the sums as they now are."""
        self.store.write(regional_sales(self._days()).coalesce(1), "gold", "sales_by_region")
        self.store.remove_replaced("gold", "sales_by_region")

    def run(self, changes: DataFrame, available_now: bool = True):
        """Land the change stream and keep all tables current; resumes from its checkpoint."""
        return land_change_feed(changes, f"{self.root}/bronze/order_changes", f"{self.root}/checkpoint",
                                self.apply, available_now)

    def sales_by_region(self) -> DataFrame:
        return self.store.read("gold", "sales_by_region")


def live_gold_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bring all layers up to date with the changes present and return the regional sales."""
    live = LiveSales(spark, f"{lake(spark, folder).root}/streams/live_sales", stored_customers(spark, folder))
    live.initialize(tables.order_docs(spark, folder))
    if not live.store.exists("gold", "sales_by_region"):
        live.publish()
    live.run(tables.stream_collection(spark, folder, "order_changes"))
    return live.sales_by_region()


# --- SQL check (DuckDB) -------------------------------------------------------

LIVE_SALES_SQL = f"""WITH {CURRENT_ORDERS_CTE}, {CUSTOMER_REGION_CTE},
typed AS (SELECT customer_id, CASE WHEN total_amount IS NULL OR isnan(total_amount) THEN 0 ELSE total_amount END AS total,
                 CASE WHEN regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                      THEN try_strptime(order_date, '%Y-%m-%d')::DATE END AS day FROM cur)
SELECT region, sum(total) AS total_sales, count(*) AS total_orders, avg(total) AS average_order_value,
       min(day) AS first_order_date, max(day) AS last_order_date
FROM typed LEFT JOIN cust USING (customer_id) GROUP BY region"""
