"""Predictive models trained and scored with Spark ML.

Both models are fitted on distributed DataFrames (no sampling, no driver
collection of rows) and saved with Spark ML's writer, so a scoring job can
load them for new orders or customers. The trees keep their training rows in
memory and read them in every pass, so these are dealt to tasks of bounded size.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.expressions import days_between, is_fulfilled
from orderlake.plans.customers import stored_customers
from orderlake.plans.orders import order_grain
from orderlake.plans.reports import order_details
from orderlake.session import saved
from orderlake.sources import tables
from orderlake.sources.store import lake

SHIPPING_SPLIT_DATE = "2024-07-01"
REPEAT_CUTOFF = "2024-07-01"
TASK_ROWS = 200_000  # training rows that one task holds


def dealt_evenly(rows: DataFrame) -> DataFrame:
    """The rows in equal parts of at most about TASK_ROWS, at least one for each core."""
    parts = -(-rows.count() // TASK_ROWS)
    return rows.repartition(max(parts, rows.sparkSession.sparkContext.defaultParallelism))


def shipping_examples(details: DataFrame) -> DataFrame:
    """Fulfilled orders with both dates: features and the label ``days``."""
    shipped = details.where(is_fulfilled("status") & F.col("order_date").isNotNull()
                            & F.col("shipping_date").isNotNull())
    return shipped.select(
        "order_id", "order_date",
        days_between("order_date", "shipping_date").alias("days"),
        F.col("item_count").cast("double").alias("item_count"),
        F.month("order_date").cast("double").alias("order_month"),
        F.coalesce(F.col("region"), F.lit("unknown")).alias("region"),
        F.col("status"))


def shipping_days_model(details: DataFrame, model_path: str | None = None) -> DataFrame:
    """Train on orders before the split date, score the rest.

    Returns (order_id, actual_days, predicted_days) for evaluation orders.
    """
    examples = saved(shipping_examples(details))
    train = examples.where(F.col("order_date") < F.lit(SHIPPING_SPLIT_DATE))
    test = examples.where(F.col("order_date") >= F.lit(SHIPPING_SPLIT_DATE))
    stages = [
        StringIndexer(inputCols=["region", "status"], outputCols=["region_ix", "status_ix"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["region_ix", "status_ix"], outputCols=["region_v", "status_v"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["item_count", "order_month", "region_v", "status_v"],
                        outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="days", maxIter=40, maxDepth=4,
                     lossType="absolute", seed=3),
    ]
    model = Pipeline(stages=stages).fit(dealt_evenly(train.withColumn("days", F.col("days").cast("double"))))
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(test)
    return scored.select("order_id", F.col("days").cast("int").alias("actual_days"),
                         F.col("prediction").alias("predicted_days"))


def repeat_examples(orders: DataFrame, cutoff: str = REPEAT_CUTOFF) -> DataFrame:
    """Per customer with an order before the cutoff: history features and the label."""
    buying = orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    before = F.col("order_date") < F.lit(cutoff)
    per_customer = buying.groupBy("customer_id").agg(
        F.count_if(before).alias("orders_before"),
        F.sum(F.when(before, F.col("total_amount"))).alias("spend_before"),
        F.max(F.when(before, F.col("order_date"))).alias("last_before"),
        F.min(F.when(before, F.col("order_date"))).alias("first_before"),
        F.max(F.when(~before, F.lit(1))).alias("_later"))
    scored = per_customer.where(F.col("orders_before") > 0)
    return scored.select(
        "customer_id",
        F.coalesce(F.col("_later"), F.lit(0)).cast("int").alias("label"),
        F.log1p(F.col("orders_before").cast("double")).alias("f_orders"),
        F.log1p(F.greatest(F.col("spend_before"), F.lit(0.0))).alias("f_spend"),
        F.datediff(F.to_date(F.lit(cutoff)), F.col("last_before")).cast("double")
        .alias("f_recency"),
        F.datediff(F.col("last_before"), F.col("first_before")).cast("double")
        .alias("f_span"))


def is_holdout(customer_id) -> F.Column:
    """Customers whose id ends in 0 or 5 are held out of training."""
    return F.substring(F.col(customer_id), -1, 1).isin("0", "5")


def repeat_purchase_model(orders: DataFrame, model_path: str | None = None) -> DataFrame:
    examples = saved(repeat_examples(orders))
    features = ["f_orders", "f_spend", "f_recency", "f_span"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features"),
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=3,
                      seed=5),
    ])
    model = pipeline.fit(dealt_evenly(examples.where(~is_holdout("customer_id"))))
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(examples)
    return scored.select("customer_id", "label",
                         vector_to_array("probability")[1].alias("probability"))


def shipping_days_model_job(spark: SparkSession, folder: str) -> DataFrame:
    details = order_details(order_grain(tables.order_docs(spark, folder)),
                            stored_customers(spark, folder))
    return shipping_days_model(details, f"{lake(spark, folder).root}/models/shipping_days")


def repeat_purchase_model_job(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_purchase_model(order_grain(tables.order_docs(spark, folder)),
                                 f"{lake(spark, folder).root}/models/repeat_purchase")
