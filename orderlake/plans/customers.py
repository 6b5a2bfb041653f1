"""Customer-grain tables: one flat row per customer with its region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.expressions import full_name, normalized_state, strict_date
from orderlake.operators.latest import newest_per_key
from orderlake.sources import tables
from orderlake.sources.store import publish


def customer_region(customers: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per non-NULL customer_id, newest document winning, with its region."""
    newest = newest_per_key(
        customers, "customer_id", "_id",
        ["_id", "first_name", "last_name", "email", "address_state", "registration_date"])
    flat = newest.select(
        "customer_id",
        full_name("first_name", "last_name").alias("customer_name"),
        "email",
        F.col("address_state").alias("state"),
        normalized_state("address_state").alias("_state_key"),
        strict_date("registration_date").alias("registration_date"),
    )
    lookup = regions.select("state_code", "region")
    joined = flat.join(lookup, flat["_state_key"] == lookup["state_code"], "left")
    return joined.select("customer_id", "customer_name", "email", "state", "region",
                         "registration_date")


def customer_region_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_region(tables.customer_docs(spark, folder), tables.state_regions(spark, folder))


def stored_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The customer-region table as stored.

    Joins with it find a table of known size: a small one is broadcast, and beside a
    large one Spark splits the orders of an account that places very many.
    """
    return publish(spark, folder, customer_region_job(spark, folder), "silver", "customer_region")


# --- SQL checks (DuckDB) ----------------------------------------------------

CUSTOMER_REGION_CTE = """newest_customers AS (
  SELECT * FROM customer_docs WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _id DESC) = 1
),
cust AS (
  SELECT c.customer_id,
         concat_ws(' ', c.first_name, c.last_name) AS customer_name,
         c.email, c.address_state AS state, r.region,
         CASE WHEN regexp_full_match(c.registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(c.registration_date, '%Y-%m-%d')::DATE END AS registration_date
  FROM newest_customers c
  LEFT JOIN state_regions r ON upper(trim(c.address_state)) = r.state_code
)"""

CUSTOMER_REGION_SQL = f"WITH {CUSTOMER_REGION_CTE} SELECT * FROM cust"
