"""A current orders table kept up to date from the change feed.

The state is a base table, one row per order, and small tables of changes:

* each micro-batch is reduced to each order's last event, ordered by
  (cluster_time, change_id), and only these rows are written, under the batch's
  id, so a batch that runs again replaces its own rows;
* readers take the greatest version of each order over base and changes, the
  snapshot document counting as older than every event, so neither arrival
  order nor redelivery matters;
* deletes stay as marked rows, so a late, older update cannot bring a deleted
  order back;
* every ``COMPACT_EVERY`` batches the changes are merged into a new base, and
  readers skip the batches it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.expressions import strict_date
from orderlake.operators.clean import explode_items
from orderlake.operators.latest import newest_per_key
from orderlake.sources.store import TableStore
from orderlake.streaming.change_feed import run_stream
from orderlake.streaming.sinks import BATCH_COLUMN, has_batches, read_batches, write_batch

DOC_FIELDS = ["customer_id", "item_product_ids", "item_quantities", "item_unit_prices",
              "order_date", "shipping_date", "status", "total_amount"]
CURRENT_COLUMNS = ["order_id"] + DOC_FIELDS + ["last_change_id"]
LINE_COLUMNS = ["order_id", "customer_id", "Product_id", "quantity", "unit_price",
                "order_date", "shipping_date", "status", "total_amount"]
STATE = "current_orders"
STATE_COLUMNS = ["order_id"] + DOC_FIELDS + ["last_cluster_time", "last_change_id", "deleted"]
COMPACT_EVERY = 100


def newest_versions(state: DataFrame) -> DataFrame:
    """One row per order: its greatest (cluster_time, change_id), NULL for the snapshot being least.

    Most orders have one version and none has many, so reducing them before they are
    brought together would only sort the whole table once more.
    """
    version = F.struct("last_cluster_time", "last_change_id")
    return newest_per_key(state.repartition("order_id").withColumn("_v", version), "order_id", "_v", STATE_COLUMNS[1:]).select(*STATE_COLUMNS)


def status_counts(current: DataFrame) -> DataFrame:
    return current.groupBy("status").agg(F.count(F.lit(1)).alias("orders"))


def current_lines(current: DataFrame) -> DataFrame:
    """Flattened, typed, zero-filled and deduplicated lines of current orders."""
    lines = explode_items(current, ["order_id", "customer_id", "order_date", "shipping_date",
                                    "status", "total_amount"])
    typed = lines.select(
        "order_id", "customer_id", F.col("product_id").alias("Product_id"),
        "quantity", "unit_price", strict_date("order_date").alias("order_date"),
        strict_date("shipping_date").alias("shipping_date"), "status", "total_amount")
    return typed.na.fill(0, ["quantity", "unit_price", "total_amount"]).distinct().select(*LINE_COLUMNS)


class CurrentOrdersSync:
    """Maintains current orders under a store's root."""

    def __init__(self, spark: SparkSession, store_root: str, fmt: str = "parquet"):
        self.spark = spark
        self.store = TableStore(spark, store_root, fmt)
        self.changes = f"{self.store.root}/state/order_changes"

    def initialize(self, snapshot_docs: DataFrame) -> None:
        """Start from one document per non-NULL order_id (greatest _id), unless an earlier run has."""
        if self.store.exists("state", STATE):
            return
        newest = newest_per_key(snapshot_docs.select("order_id", "_id", *DOC_FIELDS).where("order_id is not null")
                                .repartition("order_id"), "order_id", "_id")
        self.store.write(newest.select(
            "order_id", *DOC_FIELDS, F.lit(None).cast("timestamp").alias("last_cluster_time"),
            F.lit(None).cast("bigint").alias("last_change_id"), F.lit(False).alias("deleted"),
            F.lit(-1).cast("bigint").alias("through_batch")), "state", STATE)

    def apply(self, events: DataFrame, batch_id: int) -> None:
        """Write the last event of each order of one micro-batch."""
        version = F.struct(F.col("cluster_time").alias("t"), F.col("change_id").alias("c"))
        last = newest_per_key(events.withColumn("_v", version), "order_id", "_v",
                              ["op", "change_id", "cluster_time"] + [f"doc_{f}" for f in DOC_FIELDS])
        write_batch(last.select(
            "order_id", *[F.col(f"doc_{f}").alias(f) for f in DOC_FIELDS],
            F.col("cluster_time").alias("last_cluster_time"), F.col("change_id").alias("last_change_id"),
            (F.col("op") == "delete").alias("deleted")), self.changes, batch_id)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            self.compact(batch_id)

    def compact(self, batch_id: int) -> None:
        """Merge the changes of all batches up to ``batch_id`` into a new base table."""
        merged = newest_versions(self._versions(batch_id))
        self.store.write(merged.withColumn("through_batch", F.lit(batch_id).cast("bigint")), "state", STATE)

    def _versions(self, up_to: int | None = None) -> DataFrame:
        base = self.store.read("state", STATE)
        if not has_batches(self.spark, self.changes):
            return base.select(*STATE_COLUMNS)
        through = base.agg(F.coalesce(F.max("through_batch"), F.lit(-1))).first()[0]
        later = read_batches(self.spark, self.changes).where(F.col(BATCH_COLUMN) > through)
        if up_to is not None:
            later = later.where(F.col(BATCH_COLUMN) <= up_to)
        return base.select(*STATE_COLUMNS).unionByName(later.select(*STATE_COLUMNS))

    def run(self, changes: DataFrame, checkpoint: str, available_now: bool = True):
        """Drive :meth:`apply` from a change stream."""
        return run_stream(changes, self.apply, checkpoint, available_now)

    def current_orders(self) -> DataFrame:
        return newest_versions(self._versions()).where(~F.col("deleted")).select(*CURRENT_COLUMNS)

    def status_counts(self) -> DataFrame:
        return status_counts(self.current_orders())

    def order_lines(self) -> DataFrame:
        return current_lines(self.current_orders())


# --- SQL checks (DuckDB) ----------------------------------------------------

# Current orders: the snapshot's newest document per order, overridden by the
# last distinct event of each order in (cluster_time, change_id) order.
CURRENT_ORDERS_CTE = """snap AS (
  SELECT * FROM order_docs WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _id DESC) = 1),
ev AS (SELECT DISTINCT * FROM order_changes),
last_ev AS (SELECT * FROM ev QUALIFY row_number() OVER
            (PARTITION BY order_id ORDER BY cluster_time DESC, change_id DESC) = 1),
cur AS (
  SELECT order_id, customer_id, item_product_ids, item_quantities, item_unit_prices,
         order_date, shipping_date, status, total_amount, NULL::BIGINT AS last_change_id
  FROM snap WHERE order_id NOT IN (SELECT order_id FROM last_ev)
  UNION ALL
  SELECT order_id, doc_customer_id, doc_item_product_ids, doc_item_quantities,
         doc_item_unit_prices, doc_order_date, doc_shipping_date, doc_status,
         doc_total_amount, change_id
  FROM last_ev WHERE op <> 'delete')"""

ORDERS_CURRENT_SQL = f"WITH {CURRENT_ORDERS_CTE} SELECT * FROM cur"

LIVE_STATUS_COUNTS_SQL = f"""WITH {CURRENT_ORDERS_CTE}
SELECT status, count(*) AS orders FROM cur GROUP BY status"""

CURRENT_ORDER_LINES_SQL = f"""WITH {CURRENT_ORDERS_CTE}
SELECT DISTINCT order_id, customer_id, item_product_ids[i] AS Product_id,
       COALESCE(item_quantities[i], 0) AS quantity,
       CASE WHEN item_unit_prices[i] IS NULL OR isnan(item_unit_prices[i]) THEN 0.0
            ELSE item_unit_prices[i] END AS unit_price,
       CASE WHEN regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN try_strptime(order_date, '%Y-%m-%d')::DATE END AS order_date,
       CASE WHEN regexp_full_match(shipping_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN try_strptime(shipping_date, '%Y-%m-%d')::DATE END AS shipping_date,
       status,
       CASE WHEN total_amount IS NULL OR isnan(total_amount) THEN 0.0 ELSE total_amount END
         AS total_amount
FROM cur, LATERAL (SELECT unnest(range(1, greatest(COALESCE(len(item_product_ids), 0), COALESCE(len(item_quantities), 0), COALESCE(len(item_unit_prices), 0)) + 1)) AS i)"""
