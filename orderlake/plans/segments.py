"""Customer segmentation by k-means over recency, frequency and spend.

Features are log-scaled and standardized over customers. Spark ML's k-means
(k-means|| initialisation, distributed Lloyd iterations) finds the clusters;
further Lloyd steps written as DataFrame aggregates run until no customer
changes segment, so every customer's own centroid (the mean of its
members) is its nearest one. Only the k centroids travel to the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.customer_analytics import customer_rfm
from orderlake.plans.orders import order_grain
from orderlake.sources import tables

FEATURES = ["f_recency", "f_frequency", "f_spend"]
SEGMENTS = 4


def rfm_features(rfm: DataFrame) -> DataFrame:
    raw = rfm.select(
        "customer_id",
        F.log1p(F.greatest(F.col("recency_days"), F.lit(0)).cast("double")).alias("f_recency"),
        F.log(F.col("frequency").cast("double")).alias("f_frequency"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("f_spend"))
    stats = raw.agg(*[F.avg(c).alias(f"{c}_mean") for c in FEATURES],
                    *[F.stddev_pop(c).alias(f"{c}_sd") for c in FEATURES])
    scaled = {}
    for c in FEATURES:
        mean = stats.select(f"{c}_mean").scalar()
        sd = stats.select(f"{c}_sd").scalar()
        scaled[c] = F.when(sd > 0, (F.col(c) - mean) / sd).otherwise(F.lit(0.0))
    return raw.withColumns(scaled)


def _distance(center: list) -> Column:
    """Distance of a row's features from a point given as columns or numbers."""
    return F.sqrt(sum((F.col(c) - center[i]) ** 2 for i, c in enumerate(FEATURES)))


def _assign(features: DataFrame, centers: list[list[float]]) -> DataFrame:
    dists = [_distance([F.lit(float(x)) for x in center]) for center in centers]
    nearest = F.least(*dists)
    segment = F.lit(None).cast("int")
    for k in reversed(range(len(centers))):
        segment = F.when(dists[k] == nearest, F.lit(k)).otherwise(segment)
    return features.withColumn("segment", segment)


def _means(assigned: DataFrame) -> dict[int, list[float]]:
    rows = assigned.groupBy("segment").agg(*[F.avg(c).alias(c) for c in FEATURES]).collect()
    return {r["segment"]: [r[c] for c in FEATURES] for r in rows}


def kmeans_segments(rfm: DataFrame, k: int = SEGMENTS, seed: int = 11) -> DataFrame:
    features = rfm_features(rfm).cache()
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="v").transform(features)
    model = KMeans(k=k, seed=seed, featuresCol="v", maxIter=100, tol=0.0).fit(vectors)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    while True:
        assigned = _assign(features, centers)
        means = _means(assigned)
        if len(means) < len(centers):  # an empty segment starts again at the customer farthest off
            own = _distance([F.element_at(F.array(*[F.lit(c[i]) for c in centers]), F.col("segment") + 1)
                             for i in range(len(FEATURES))])
            far = assigned.agg(F.max(F.struct(own.alias("d"), *FEATURES)).alias("far")).first()["far"]
            if not far or far["d"] == 0:
                break  # fewer different customers than segments
            empty = next(i for i in range(len(centers)) if i not in means)
            centers[empty] = [far[c] for c in FEATURES]
            continue
        moved = _assign(assigned.withColumnRenamed("segment", "_was"), [means[i] for i in range(len(centers))])
        centers = [means[i] for i in range(len(centers))]
        if moved.where("segment != _was").isEmpty():
            break
    order = sorted(range(len(centers)), key=lambda i: centers[i][2])
    centers = [centers[i] for i in order]
    assigned = _assign(features, centers)
    distance = F.sqrt(sum((F.col(c) - F.col(f"_c{i}")) ** 2 for i, c in enumerate(FEATURES)))
    centroid_cols = {f"_c{i}": F.element_at(
        F.array(*[F.lit(float(center[i])) for center in centers]), F.col("segment") + 1)
        for i in range(len(FEATURES))}
    return (assigned.withColumns(centroid_cols)
            .select("customer_id", F.col("segment").cast("int"), distance.alias("distance")))


def customer_segments_kmeans_job(spark: SparkSession, folder: str) -> DataFrame:
    return kmeans_segments(customer_rfm(order_grain(tables.order_docs(spark, folder))))
