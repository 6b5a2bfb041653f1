"""How unusual each order is in amount, size, timing and shipping.

Each measure of an order is set against the median and the spread of all orders,
leaving out the outer twentieths. The score adds up the logarithm of one plus the squared distance, so one
wild value stands out without hiding the rest, and errors in the data do not
shift what counts as usual. ``reason`` names the measure that adds most.

| Measure | What it catches |
| --- | --- |
| amount | totals of an unusual size |
| size | unusually many or few units |
| unit_value | totals that do not fit the number of units |
| charge_gap | totals that differ from the sum of the lines |
| loading | orders that were stored long after, or before, their date |
| shipping | shipping that took very long, or began before the order |
| registration | orders from before the customer registered |

A measure that an order lacks, such as the shipping time of an open order, adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.expressions import (
    days_between, items_quantity_sum, strict_date, zero_if_missing,
)
from orderlake.operators.latest import newest_per_key
from orderlake.plans.customers import stored_customers
from orderlake.session import saved
from orderlake.sources import tables

MEASURES = ["amount", "size", "unit_value", "charge_gap", "loading", "shipping", "registration"]
LEAST_SPREAD = 0.25  # of a measure that is the same for most orders; all measures are logarithms
ACCURACY = 10_000


def signed_log(value: Column) -> Column:
    return F.signum(value) * F.log1p(F.abs(value))


def order_measures(docs: DataFrame, customers: DataFrame) -> DataFrame:
    """(order_id, customer_id, measures...) from each order's newest document."""
    lines = F.aggregate(
        F.arrays_zip("item_quantities", "item_unit_prices"), F.lit(0.0),
        lambda total, item: total + F.coalesce(
            item["item_quantities"] * item["item_unit_prices"], F.lit(0.0)))
    loaded = F.to_date(F.timestamp_seconds(F.conv(F.substring("_id", 1, 8), 16, 10).cast("long")))
    orders = newest_per_key(docs.select(
        "_id", "order_id", "customer_id", strict_date("order_date").alias("ordered"),
        strict_date("shipping_date").alias("shipped"), loaded.alias("loaded"),
        zero_if_missing("total_amount").alias("total"), items_quantity_sum("item_quantities").alias("units"),
        F.coalesce(lines, F.lit(0.0)).alias("line_total")), "order_id", "_id")
    known = customers.select("customer_id", "registration_date")
    early = F.greatest(days_between("ordered", "registration_date"), F.lit(0))
    total, units = signed_log(F.col("total")), signed_log(F.col("units"))
    return orders.join(known, "customer_id", "left").select(
        "order_id", "customer_id", total.alias("amount"), units.alias("size"),
        (total - units).alias("unit_value"),
        (total - signed_log(F.col("line_total"))).alias("charge_gap"),
        signed_log(days_between("ordered", "loaded")).alias("loading"),
        signed_log(days_between("ordered", "shipped")).alias("shipping"),
        signed_log(early).alias("registration"))


def anomaly_scores(measures: DataFrame) -> DataFrame:
    """(order_id, customer_id, score, reason); the score is 0 for an order usual in all ways."""
    measures = saved(measures)
    usual = measures.agg(*[F.percentile_approx(m, [0.05, 0.25, 0.5, 0.75, 0.95], ACCURACY).alias(m)
                           for m in MEASURES]).first()
    parts = []
    for name in MEASURES:
        lowest, low, middle, high, highest = usual[name] or [0.0] * 5
        # Both ranges give the standard deviation if the measure is normally distributed.
        spread = max((high - low) / 1.349, (highest - lowest) / 3.29, LEAST_SPREAD)
        distance = (F.col(name) - middle) / spread
        parts.append(F.struct(F.coalesce(F.log1p(distance * distance), F.lit(0.0)).alias("part"),
                              F.lit(name).alias("name")))
    scored = measures.select("order_id", "customer_id", F.array(*parts).alias("parts"))
    most = F.array_max("parts")
    return scored.select(
        "order_id", "customer_id",
        F.aggregate("parts", F.lit(0.0), lambda total, p: total + p["part"]).alias("score"),
        F.when(most["part"] > 0, most["name"]).alias("reason"))


def order_anomaly_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    return anomaly_scores(order_measures(tables.order_docs(spark, folder), stored_customers(spark, folder)))
