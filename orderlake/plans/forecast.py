"""Monthly quantities per product, forecast for the months after the last one.

The season comes from all products together: each calendar month's sales against
the mean of the year around it. Each product's own level is smoothed over its
deseasonalised months, with the smoothing that would have predicted its past
months best. A forecast is the level times the season of its month. Levels are
smoothed as square roots, so that a rare bulk order does not raise the forecast
for months: it tells what a typical month will need, not the long-term mean.

Months run from a product's first sale to the last month of the whole table, and
count 0 where nothing was sold or more was returned than sold. Lines without
product or order date do not count; a NULL quantity is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.plans.orders import order_lines
from orderlake.session import saved
from orderlake.sources import tables

AHEAD = 3
SMOOTHINGS = (0.03, 0.1, 0.2, 0.4)


def monthly_quantities(lines: DataFrame) -> DataFrame:
    """(product_id, month, quantity) for the months with lines; months are first days."""
    return (lines.where("product_id is not null and order_date is not null")
            .groupBy("product_id", F.trunc("order_date", "month").alias("month"))
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("quantity")))


def seasons(monthly: DataFrame) -> DataFrame:
    """(season_month 1-12, season): a calendar month's sales against the year around it.

    Only months with half a year on both sides count. A calendar month without any gets no row.
    Seasons are drawn towards 1 by the share of their differences that chance explains, judged by
    how much the same calendar month varies between years.
    """
    totals = monthly.groupBy("month").agg(F.sum("quantity").alias("total"))
    position = F.year("month") * 12 + F.month("month")
    # One row a month: the window holds as many rows as the table has months.
    around = Window.orderBy("position").rangeBetween(-6, 6)
    months = (totals.withColumn("position", position)
            .select("month", "total", F.avg("total").over(around).alias("usual"),
                    F.count("*").over(around).alias("months"))
            .where("months = 13 and usual > 0")
            .groupBy(F.month("month").alias("season_month"))
            .agg(F.avg(F.col("total") / F.col("usual")).alias("mean"),
                 (F.var_samp(F.col("total") / F.col("usual")) / F.count("*")).alias("chance")))
    twelve = Window.partitionBy(F.lit(1))  # one row a calendar month
    trust = F.greatest(1.0 - F.avg("chance").over(twelve) / F.nullif(F.var_samp("mean").over(twelve), F.lit(0.0)),
                       F.lit(0.0))
    return months.select("season_month", F.greatest(
        1.0 + (F.col("mean") - 1.0) * trust, F.lit(0.05)).alias("season"))


def _smoothed(series: Column, weight: float) -> Column:
    """The last level of a series smoothed with ``weight``, and its squared errors on the way."""
    start = F.struct(F.lit(0.0).alias("level"), F.lit(0.0).alias("error"), F.lit(0.0).alias("seen"))

    def step(state: Column, value: Column) -> Column:
        # Early months weigh alike, so that the first one does not linger in the level.
        share = F.greatest(F.lit(weight), 1.0 / (state["seen"] + 1.0))
        miss = value - state["level"]
        return F.struct((state["level"] + share * miss).alias("level"),
                        (state["error"] + F.when(state["seen"] > 0, miss * miss).otherwise(0.0)).alias("error"),
                        (state["seen"] + 1.0).alias("seen"))
    end = F.aggregate(series, start, step)
    return F.struct(end["error"].alias("error"), end["level"].alias("level"))


def forecast_demand(monthly: DataFrame, ahead: int = AHEAD) -> DataFrame:
    """(product_id, month, forecast_quantity, year_before): the next ``ahead`` months of each product.

    ``year_before`` is the quantity sold in the same month a year earlier, for comparison.
    """
    monthly = saved(monthly)
    season = {row["season_month"]: row["season"] for row in seasons(monthly).collect()}  # twelve at most
    last = F.lit(monthly.agg(F.max("month")).first()[0]).cast("date")
    history = monthly.groupBy("product_id").agg(
        F.min("month").alias("first"),
        F.map_from_entries(F.collect_list(F.struct("month", "quantity"))).alias("sold"))
    by_month = F.array(*[F.lit(float(season.get(number, 1.0))) for number in range(1, 13)])

    def season_of(month: Column) -> Column:
        return F.element_at(by_month, F.month(month))

    def sold_in(month: Column) -> Column:
        return F.coalesce(F.element_at("sold", month), F.lit(0.0))

    months = F.sequence(F.col("first"), last, F.expr("interval 1 month"))
    levels = (history.withColumn("series", F.transform(
        months, lambda m: F.sqrt(F.greatest(sold_in(m), F.lit(0.0)) / season_of(m))))
              .withColumn("best", F.least(*[_smoothed(F.col("series"), w) for w in SMOOTHINGS])))
    coming = F.sequence(F.add_months(last, 1), F.add_months(last, ahead), F.expr("interval 1 month"))
    return (levels.select("product_id", "best", "sold", F.explode(coming).alias("month"))
            .select("product_id", "month",
                    (F.pow("best.level", F.lit(2.0)) * season_of(F.col("month"))).alias("forecast_quantity"),
                    sold_in(F.add_months("month", -12)).alias("year_before")))


def product_demand_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    return forecast_demand(monthly_quantities(order_lines(tables.order_docs(spark, folder))))
