"""Erasing the personal data of customers who have been inactive for years.

A customer's last activity is the latest real date among the registrations in
its documents and its orders. Ids match whatever their case and outer spaces.
Names, contact data and the address below the state become NULL in every stored
table that holds them. Rows, ids and states stay, so no sales figure changes.

Replaced copies of these tables would still hold the data. They are removed too,
except copies that an earlier run of the library left, which are returned for
removal with the storage's own tools. Loading a collection again brings back
what its source still holds, so erase after each load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.expressions import strict_date
from orderlake.plans.silver import silver_customer_orders, silver_customers, silver_orders
from orderlake.session import saved
from orderlake.sources import tables
from orderlake.sources.store import TableStore, lake

YEARS = 3
AS_OF = "2025-01-01"

# Personal columns of each stored table.
PERSONAL = {
    ("bronze", "bronze_customers"): ["first_name", "last_name", "email", "phone", "address_street",
                                     "address_city", "address_zip"],
    ("silver", "silver_customers"): ["first_name", "last_name", "email", "phone", "street", "city", "zip"],
    ("silver", "silver_customer_orders"): ["first_name", "last_name", "email", "phone", "street", "city", "zip",
                                           "Customer_name"],
    ("silver", "customer_region"): ["customer_name", "email"],
    ("gold", "orders_analytics"): ["customer_name", "customer_email"],
}


def customer_key(customer_id="customer_id") -> Column:
    return F.upper(F.trim(customer_id))


def expired_customers(customers: DataFrame, orders: DataFrame, as_of: str = AS_OF, years: int = YEARS) -> DataFrame:
    """(customer_key) of customers whose last activity lies more than ``years`` before ``as_of``.

    A customer without any real date has not expired.
    """
    active = (customers.select(customer_key().alias("customer_key"), strict_date("registration_date").alias("day"))
              .union(orders.select(customer_key(), strict_date("order_date"))))
    limit = F.add_months(F.lit(as_of).cast("date"), -12 * years)
    known = (customers.where("customer_id is not null").select(customer_key().alias("customer_key")).distinct())
    return (active.groupBy("customer_key").agg(F.max("day").alias("day")).where(F.col("day") < limit)
            .join(known, "customer_key", "left_semi").select("customer_key"))


def erased(rows: DataFrame, expired: DataFrame, personal: list[str]) -> DataFrame:
    """The rows with the personal columns of expired customers NULL, and ``_changed`` where that removes a value."""
    gone = F.col("_expired").isNotNull()
    marked = rows.join(expired.select("customer_key", F.lit(True).alias("_expired")),
                       customer_key(rows["customer_id"]) == F.col("customer_key"), "left")
    held = reduce(Column.__or__, [F.col(c).isNotNull() for c in personal])
    return marked.select(*[F.when(~gone, F.col(c)).alias(c) if c in personal else F.col(c) for c in rows.columns],
                         (gone & held).alias("_changed"))


def erase_expired(store: TableStore, expired: DataFrame) -> list[str]:
    """Erase in all stored tables that hold personal data; returns older copies that are still there.

    A table without anything to erase is not written again.
    """
    left = []
    for (layer, name), personal in PERSONAL.items():
        if not store.exists(layer, name):
            continue
        rows = erased(store.read(layer, name), expired, personal)
        if not rows.where("_changed").isEmpty():
            store.write(rows.drop("_changed"), layer, name)
        left += store.remove_replaced(layer, name)
    return left


def customer_data_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    """Erase in the folder's lake, after building those of its customer tables that are missing.

    Returns the stored customer documents, one row each.
    """
    store = lake(spark, folder)
    orders, customers = tables.order_docs(spark, folder), tables.customer_docs(spark, folder)
    if not store.exists("bronze", "bronze_customers"):
        store.write(customers, "bronze", "bronze_customers")
    if not store.exists("silver", "silver_customers"):
        store.write(silver_customers(store.read("bronze", "bronze_customers")), "silver", "silver_customers")
    if not store.exists("silver", "silver_customer_orders"):
        store.write(silver_customer_orders(silver_orders(orders), store.read("silver", "silver_customers")),
                    "silver", "silver_customer_orders")
    erase_expired(store, saved(expired_customers(customers, orders)))
    return store.read("bronze", "bronze_customers").dropDuplicates(["_id"])


# --- SQL check (DuckDB) -------------------------------------------------------

_DAY = """CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN try_strptime({0}, '%Y-%m-%d')::DATE END"""
_KEEP = "CASE WHEN e.k IS NULL THEN c.{0} END AS {0}"

CUSTOMER_RETENTION_SQL = f"""WITH days AS (
  SELECT upper(trim(customer_id)) AS k, {_DAY.format('registration_date')} AS day FROM customer_docs
  UNION ALL SELECT upper(trim(customer_id)), {_DAY.format('order_date')} FROM order_docs),
expired AS (SELECT k FROM days WHERE k IS NOT NULL GROUP BY k HAVING max(day) < DATE '2022-01-01')
SELECT DISTINCT c._id, {', '.join(_KEEP.format(c) for c in ('address_street', 'address_city'))}, c.address_state,
       {_KEEP.format('address_zip')}, c.customer_id,
       {', '.join(_KEEP.format(c) for c in ('email', 'first_name', 'last_name', 'phone'))}, c.registration_date
FROM customer_docs c LEFT JOIN expired e ON upper(trim(c.customer_id)) = e.k"""
