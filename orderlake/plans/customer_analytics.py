"""Customer analytics: RFM, gaps, cohorts, tenure, data-quality lists.

Per-customer sequence questions (gaps between orders, first orders) are
answered on a (customer, day) pre-aggregate: however many orders one account
places, its group holds at most one row per calendar day, so no task has to
sort a hot customer's whole order history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.expressions import (
    month_start, months_between_starts, normalized_email, oid_seconds, oid_time, safe_ratio,
    strict_date, tenure_days, utc_date,
)
from orderlake.operators.ranking import top_n_by_rank
from orderlake.plans.customers import CUSTOMER_REGION_CTE, customer_region
from orderlake.plans.orders import ORDER_GRAIN_CTE, order_grain
from orderlake.plans.reports import sales_by_customer
from orderlake.sources import tables
from orderlake.sources.store import publish

REPORT_AS_OF = "2025-01-01"


def _buying(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())


def customer_days(orders: DataFrame) -> DataFrame:
    """Orders and sales per (customer_id, order_date) for buying customers."""
    return (_buying(orders).groupBy("customer_id", "order_date")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("sales")))


def customer_rfm(orders: DataFrame, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per buying customer."""
    return (_buying(orders).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("frequency"),
                 F.sum("total_amount").alias("monetary"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date"))
            .select("customer_id",
                    F.datediff(F.to_date(F.lit(as_of)), F.col("last_order_date"))
                    .alias("recency_days"),
                    "frequency", "monetary", "first_order_date", "last_order_date"))


def customer_order_gaps(orders: DataFrame) -> DataFrame:
    """Days between consecutive orders of each customer with two or more orders.

    Two orders on one day make a gap of 0; the mean gap telescopes to
    (last - first) / (orders - 1); minimum and maximum come from consecutive
    distinct order days.
    """
    days = customer_days(orders)
    prev = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.withColumn("_gap", F.datediff("order_date", F.lag("order_date").over(prev)))
    per_customer = gaps.groupBy("customer_id").agg(
        F.sum("orders").cast("bigint").alias("order_count"),
        F.min("order_date").alias("_first"), F.max("order_date").alias("_last"),
        F.max("orders").alias("_most_on_a_day"),
        F.min("_gap").alias("_min_gap"), F.max("_gap").alias("_max_gap"))
    repeat = per_customer.where(F.col("order_count") >= 2)
    return repeat.select(
        "customer_id", "order_count",
        (F.datediff("_last", "_first") / (F.col("order_count") - 1)).alias("mean_gap_days"),
        F.when(F.col("_most_on_a_day") > 1, F.lit(0))
        .otherwise(F.col("_min_gap")).cast("int").alias("min_gap_days"),
        F.coalesce(F.col("_max_gap"), F.lit(0)).cast("int").alias("max_gap_days"))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort ordering again in each later month."""
    active = (_buying(orders).select("customer_id", month_start("order_date").alias("month"))
              .distinct())
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    activity = (active.join(cohorts, "customer_id")
                .select("cohort_month",
                        months_between_starts("cohort_month", "month").alias("months_since"))
                .groupBy("cohort_month", "months_since")
                .agg(F.count(F.lit(1)).alias("active_customers")))
    return (activity.join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "active_customers", "cohort_size",
                    safe_ratio(F.col("active_customers"), F.col("cohort_size"), 100.0)
                    .alias("retention_pct")))


def new_vs_returning_sales_by_month(orders: DataFrame) -> DataFrame:
    """Orders and sales per month split into customers' first-day orders and the rest."""
    days = customer_days(orders)
    first = days.groupBy("customer_id").agg(F.min("order_date").alias("_first"))
    tagged = days.join(first, "customer_id").withColumn(
        "_new", F.col("order_date") == F.col("_first"))
    new, ret = F.col("_new"), ~F.col("_new")
    return (tagged.groupBy(F.year("order_date").alias("order_year"),
                           F.month("order_date").alias("order_month"))
            .agg(F.coalesce(F.sum(F.when(new, F.col("orders"))), F.lit(0)).cast("bigint")
                 .alias("new_orders"),
                 F.coalesce(F.sum(F.when(new, F.col("sales"))), F.lit(0.0)).alias("new_sales"),
                 F.coalesce(F.sum(F.when(ret, F.col("orders"))), F.lit(0)).cast("bigint")
                 .alias("returning_orders"),
                 F.coalesce(F.sum(F.when(ret, F.col("sales"))), F.lit(0.0))
                 .alias("returning_sales")))


def registrations_by_month(customers: DataFrame) -> DataFrame:
    """New registrations per month with the running total of registered customers.

    The monthly table is bounded by the calendar, so its running window runs
    over a few hundred rows at most.
    """
    monthly = (customers.groupBy(F.year("registration_date").alias("reg_year"),
                                 F.month("registration_date").alias("reg_month"))
               .agg(F.count(F.lit(1)).alias("new_customers")))
    dated = F.col("reg_year").isNotNull()
    upto = (Window.partitionBy(dated).orderBy("reg_year", "reg_month")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.select("reg_year", "reg_month", "new_customers",
                          F.when(dated, F.sum("new_customers").over(upto)).cast("bigint")
                          .alias("cumulative_customers"))


def _orders_per_customer(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_orders"))


def customer_tenure_buckets(customers: DataFrame, orders: DataFrame,
                            as_of: str = REPORT_AS_OF) -> DataFrame:
    tenure = tenure_days("registration_date", as_of)
    bucket = (F.when(F.col("registration_date").isNull(), "unknown")
              .when(tenure < 365, "<1y").when(tenure < 730, "1-2y")
              .when(tenure < 1825, "2-5y").otherwise("5y+"))
    per_customer = customers.select("customer_id", bucket.alias("tenure_bucket")).join(
        _orders_per_customer(orders), "customer_id", "left")
    return (per_customer.groupBy("tenure_bucket")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.coalesce(F.sum("_orders"), F.lit(0)).cast("bigint").alias("orders")))


def customers_by_region(customers: DataFrame, orders: DataFrame,
                        as_of: str = REPORT_AS_OF) -> DataFrame:
    buyers = orders.where(F.col("customer_id").isNotNull()).select("customer_id").distinct() \
        .withColumn("_buys", F.lit(1))
    joined = customers.join(buyers, "customer_id", "left")
    return (joined.groupBy("region")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.avg(tenure_days("registration_date", as_of)).alias("average_tenure"),
                 F.count("_buys").alias("buying_customers")))


def registration_to_first_order(customers: DataFrame, orders: DataFrame) -> DataFrame:
    first = (_buying(orders).groupBy("customer_id")
             .agg(F.min("order_date").alias("first_order_date")))
    return (customers.where(F.col("registration_date").isNotNull())
            .join(first, "customer_id")
            .select("customer_id", "registration_date", "first_order_date",
                    F.datediff("first_order_date", "registration_date")
                    .alias("days_to_first_order")))


def customers_without_orders(customers: DataFrame, docs: DataFrame) -> DataFrame:
    buyers = docs.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()) \
        .select("customer_id").distinct()
    return customers.join(buyers, "customer_id", "left_anti") \
        .select("customer_id", "registration_date")


def orphan_orders(orders: DataFrame, customer_docs: DataFrame) -> DataFrame:
    known = customer_docs.where(F.col("customer_id").isNotNull()).select("customer_id")
    return (orders.join(known, "customer_id", "left_anti")
            .select("order_id", "customer_id", "total_amount"))


def shared_customer_emails(customers: DataFrame) -> DataFrame:
    """Normalized emails held by two or more customer ids."""
    emails = customers.select(normalized_email("email").alias("email"), "customer_id") \
        .where(F.col("email").isNotNull())
    grouped = emails.groupBy("email").agg(
        F.count_distinct("customer_id").alias("customer_count"),
        F.collect_set("customer_id").alias("_ids"))
    shared = grouped.where(F.col("customer_count") >= 2)
    return shared.select("email", "customer_count", F.sort_array("_ids").alias("customer_ids"))


def customer_address_history(customer_docs: DataFrame) -> DataFrame:
    """Address validity intervals per customer from its document versions.

    A version repeating the preceding kept version's address is merged into
    it (a gaps-and-islands step with ``lag``); each kept version is valid from
    its oid time until the next kept version's.
    """
    addr = ["address_street", "address_city", "address_state", "address_zip"]
    versions = customer_docs.where(F.col("customer_id").isNotNull()) \
        .select("_id", "customer_id", *addr).distinct()
    by_oid = Window.partitionBy("customer_id").orderBy("_id")
    same_as_prev = F.lag("_id").over(by_oid).isNotNull()
    for c in addr:
        same_as_prev = same_as_prev & F.col(c).eqNullSafe(F.lag(c).over(by_oid))
    changed = versions.withColumn("_same", F.coalesce(same_as_prev, F.lit(False)))
    kept = changed.where(~F.col("_same")).withColumn("valid_from", oid_time("_id"))
    return kept.select(
        "customer_id",
        F.col("address_street").alias("street"), F.col("address_city").alias("city"),
        F.col("address_state").alias("state"), F.col("address_zip").alias("zip"),
        "valid_from",
        F.lead("valid_from").over(by_oid).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def top_customers_by_revenue(orders: DataFrame, n: int = 100) -> DataFrame:
    ranked = top_n_by_rank(sales_by_customer(orders).where(F.col("customer_id").isNotNull()),
                           [], "total_sales", n)
    return ranked.select("rank", "customer_id", "total_sales", "total_orders")


def late_loaded_orders(docs: DataFrame, min_days: int = 30) -> DataFrame:
    """Documents loaded ``min_days`` or more after the start of their order day."""
    loaded = docs.select("_id", "order_id", strict_date("order_date").alias("order_date")) \
        .distinct().withColumn("loaded_at", oid_time("_id"))
    day_start = F.unix_date("order_date").cast("bigint") * F.lit(86400)
    late = oid_seconds("_id") >= day_start + F.lit(min_days * 86400)
    return (loaded.where(F.col("order_date").isNotNull() & late)
            .select(F.col("_id").alias("oid"), "order_id", "order_date", "loaded_at",
                    F.datediff(utc_date("loaded_at"), F.col("order_date")).alias("days_late")))


# --- jobs over a source folder --------------------------------------------

def _grain(spark, folder):
    return order_grain(tables.order_docs(spark, folder))


def _customers(spark, folder):
    return customer_region(tables.customer_docs(spark, folder),
                           tables.state_regions(spark, folder))


def customer_rfm_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_rfm(_grain(spark, folder))


def customer_order_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_order_gaps(_grain(spark, folder))


def cohort_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_retention(_grain(spark, folder))


def new_vs_returning_sales_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return new_vs_returning_sales_by_month(_grain(spark, folder))


def registrations_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return registrations_by_month(_customers(spark, folder))


def customer_tenure_buckets_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_tenure_buckets(_customers(spark, folder), _grain(spark, folder))


def customers_by_region_job(spark: SparkSession, folder: str) -> DataFrame:
    return customers_by_region(_customers(spark, folder), _grain(spark, folder))


def registration_to_first_order_job(spark: SparkSession, folder: str) -> DataFrame:
    return registration_to_first_order(_customers(spark, folder), _grain(spark, folder))


def customers_without_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    return customers_without_orders(_customers(spark, folder), tables.order_docs(spark, folder))


def orphan_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_orders(_grain(spark, folder), tables.customer_docs(spark, folder))


def shared_customer_emails_job(spark: SparkSession, folder: str) -> DataFrame:
    return shared_customer_emails(_customers(spark, folder))


def customer_address_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return publish(spark, folder, customer_address_history(tables.customer_docs(spark, folder)), "silver",
                   "customer_address_history")


def top_customers_by_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_customers_by_revenue(_grain(spark, folder))


def late_loaded_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_loaded_orders(tables.order_docs(spark, folder))


# --- SQL checks (DuckDB) ----------------------------------------------------


_BUYING = "(SELECT * FROM grain WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)"

CUSTOMER_RFM_SQL = f"""WITH {ORDER_GRAIN_CTE}
SELECT customer_id, (DATE '2025-01-01' - max(order_date))::INT AS recency_days,
       count(*) AS frequency, sum(total_amount) AS monetary,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM {_BUYING} GROUP BY customer_id"""

CUSTOMER_ORDER_GAPS_SQL = f"""WITH {ORDER_GRAIN_CTE},
g AS (SELECT customer_id, order_date - lag(order_date) OVER
             (PARTITION BY customer_id ORDER BY order_date) AS gap
      FROM {_BUYING} b)
SELECT customer_id, count(*) AS order_count, avg(gap) AS mean_gap_days,
       min(gap)::INT AS min_gap_days, max(gap)::INT AS max_gap_days
FROM g GROUP BY customer_id HAVING count(*) >= 2"""

COHORT_RETENTION_SQL = f"""WITH {ORDER_GRAIN_CTE},
a AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month
      FROM {_BUYING} b),
c AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month),
act AS (SELECT c.cohort_month,
               ((year(a.month) - year(c.cohort_month)) * 12
                + month(a.month) - month(c.cohort_month))::INT AS months_since,
               count(*) AS active_customers
        FROM a JOIN c USING (customer_id) GROUP BY ALL)
SELECT act.cohort_month, months_since, active_customers, cohort_size,
       100.0 * active_customers / cohort_size AS retention_pct
FROM act JOIN s USING (cohort_month)"""

NEW_VS_RETURNING_SALES_BY_MONTH_SQL = f"""WITH {ORDER_GRAIN_CTE},
b AS (SELECT *, order_date = min(order_date) OVER (PARTITION BY customer_id) AS is_new
      FROM {_BUYING} x)
SELECT year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
       count(*) FILTER (WHERE is_new) AS new_orders,
       COALESCE(sum(total_amount) FILTER (WHERE is_new), 0.0) AS new_sales,
       count(*) FILTER (WHERE NOT is_new) AS returning_orders,
       COALESCE(sum(total_amount) FILTER (WHERE NOT is_new), 0.0) AS returning_sales
FROM b GROUP BY ALL"""

REGISTRATIONS_BY_MONTH_SQL = f"""WITH {CUSTOMER_REGION_CTE},
m AS (SELECT year(registration_date)::INT AS reg_year,
             month(registration_date)::INT AS reg_month, count(*) AS new_customers
      FROM cust GROUP BY ALL)
SELECT reg_year, reg_month, new_customers,
       CASE WHEN reg_year IS NOT NULL THEN sum(new_customers) OVER
            (PARTITION BY reg_year IS NULL ORDER BY reg_year, reg_month)::BIGINT END
         AS cumulative_customers
FROM m"""

CUSTOMER_TENURE_BUCKETS_SQL = f"""WITH {ORDER_GRAIN_CTE}, {CUSTOMER_REGION_CTE},
b AS (SELECT customer_id,
             CASE WHEN registration_date IS NULL THEN 'unknown'
                  WHEN DATE '2025-01-01' - registration_date < 365 THEN '<1y'
                  WHEN DATE '2025-01-01' - registration_date < 730 THEN '1-2y'
                  WHEN DATE '2025-01-01' - registration_date < 1825 THEN '2-5y'
                  ELSE '5y+' END AS tenure_bucket FROM cust),
o AS (SELECT customer_id, count(*) AS n FROM grain GROUP BY customer_id)
SELECT tenure_bucket, count(*) AS customers, COALESCE(sum(o.n), 0)::BIGINT AS orders
FROM b LEFT JOIN o USING (customer_id) GROUP BY tenure_bucket"""

CUSTOMERS_BY_REGION_SQL = f"""WITH {ORDER_GRAIN_CTE}, {CUSTOMER_REGION_CTE}
SELECT region, count(*) AS customers,
       avg(DATE '2025-01-01' - registration_date) AS average_tenure,
       count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM grain))
         AS buying_customers
FROM cust GROUP BY region"""

REGISTRATION_TO_FIRST_ORDER_SQL = f"""WITH {ORDER_GRAIN_CTE}, {CUSTOMER_REGION_CTE},
f AS (SELECT customer_id, min(order_date) AS first_order_date FROM {_BUYING} x
      GROUP BY customer_id)
SELECT customer_id, registration_date, first_order_date,
       (first_order_date - registration_date)::INT AS days_to_first_order
FROM cust JOIN f USING (customer_id) WHERE registration_date IS NOT NULL"""

CUSTOMERS_WITHOUT_ORDERS_SQL = f"""WITH {CUSTOMER_REGION_CTE}
SELECT customer_id, registration_date FROM cust
WHERE customer_id NOT IN (SELECT customer_id FROM order_docs
                          WHERE order_id IS NOT NULL AND customer_id IS NOT NULL)"""

ORPHAN_ORDERS_SQL = f"""WITH {ORDER_GRAIN_CTE}
SELECT order_id, customer_id, total_amount FROM grain
WHERE customer_id IS NULL OR customer_id NOT IN
      (SELECT customer_id FROM customer_docs WHERE customer_id IS NOT NULL)"""

SHARED_CUSTOMER_EMAILS_SQL = f"""WITH {CUSTOMER_REGION_CTE},
e AS (SELECT NULLIF(lower(trim(email)), '') AS email, customer_id FROM cust)
SELECT email, count(DISTINCT customer_id) AS customer_count,
       list_sort(list(DISTINCT customer_id)) AS customer_ids
FROM e WHERE email IS NOT NULL GROUP BY email HAVING count(DISTINCT customer_id) >= 2"""

CUSTOMER_ADDRESS_HISTORY_SQL = """WITH v AS (
  SELECT DISTINCT _id, customer_id, address_street, address_city, address_state, address_zip
  FROM customer_docs WHERE customer_id IS NOT NULL),
m AS (SELECT *, lag(address_street) OVER w IS NOT DISTINCT FROM address_street
                AND lag(address_city) OVER w IS NOT DISTINCT FROM address_city
                AND lag(address_state) OVER w IS NOT DISTINCT FROM address_state
                AND lag(address_zip) OVER w IS NOT DISTINCT FROM address_zip
                AND lag(_id) OVER w IS NOT NULL AS same
      FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY _id)),
k AS (SELECT customer_id, address_street AS street, address_city AS city,
             address_state AS state, address_zip AS zip, _id,
             make_timestamp(('x' || substr(_id, 1, 8))::BITSTRING::BIGINT * 1000000)
               AS valid_from
      FROM m WHERE NOT same)
SELECT customer_id, street, city, state, zip, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY _id) AS valid_to,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY _id) IS NULL AS is_current
FROM k"""

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""WITH {ORDER_GRAIN_CTE},
s AS (SELECT customer_id, sum(total_amount) AS total_sales, count(*) AS total_orders
      FROM grain WHERE customer_id IS NOT NULL GROUP BY customer_id),
r AS (SELECT rank() OVER (ORDER BY total_sales DESC)::INT AS rank, * FROM s)
SELECT rank, customer_id, total_sales, total_orders FROM r WHERE rank <= 100"""
