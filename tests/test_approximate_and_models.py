"""Approximate queries stay within their stated error; sampling and k-means laws hold."""

import math

import pytest
from pyspark.sql import functions as F

from orderlake.plans import baskets, models, reports, segments
from orderlake.plans.customer_analytics import customer_rfm
from orderlake.plans.orders import order_grain, order_lines
from orderlake.sources import tables


def test_stratified_sample_is_seeded_and_balanced(spark, sf001):
    grain = order_grain(tables.order_docs(spark, sf001))
    a = reports.stratified_order_sample(grain, seed=1)
    b = reports.stratified_order_sample(grain, seed=1)
    c = reports.stratified_order_sample(grain, seed=2)
    assert a.exceptAll(b).count() == 0
    assert a.exceptAll(c).count() > 0
    sizes = {r[0]: r[1] for r in grain.groupBy("status").count().collect()}
    taken = {r[0]: r[1] for r in a.groupBy("status").count().collect()}
    for status, n in sizes.items():
        if n >= 1000:
            k = taken.get(status, 0)
            assert abs(k - 0.1 * n) <= 4 * math.sqrt(0.09 * n)


def test_kmeans_segments_are_stable(spark, sf001):
    rfm = customer_rfm(order_grain(tables.order_docs(spark, sf001)))
    out = segments.kmeans_segments(rfm)
    feats = {r[0]: list(r[1:]) for r in segments.rfm_features(rfm).select(
        "customer_id", *segments.FEATURES).collect()}
    seg = {r[0]: r[1] for r in out.collect()}
    members = {}
    for cid, s in seg.items():
        members.setdefault(s, []).append(feats[cid])
    assert sorted(members) == [0, 1, 2, 3]
    means = {s: [sum(v[i] for v in vs) / len(vs) for i in range(3)] for s, vs in members.items()}
    assert [means[s][2] for s in range(4)] == sorted(means[s][2] for s in range(4))
    for cid, s in seg.items():
        d = {k: math.dist(feats[cid], m) for k, m in means.items()}
        assert d[s] <= min(d.values()) + 1e-9


def test_components_match_union_find(spark, sf001):
    lines = order_lines(tables.order_docs(spark, sf001))
    pairs = baskets.product_pair_counts(lines).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for r in pairs:
        a, b = find(r["product_a"]), find(r["product_b"])
        if a != b:
            parent[max(a, b)] = min(a, b)
    expected = {n: find(n) for n in parent}
    got = {r[0]: r[1] for r in baskets.product_copurchase_components(lines).collect()}
    assert got == expected


def test_models_meet_their_accuracy_laws(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from orderlake.plans.customers import customer_region
    from orderlake.plans.reports import order_details
    grain = order_grain(tables.order_docs(spark, sf001))
    details = order_details(grain, customer_region(tables.customer_docs(spark, sf001),
                                                   tables.state_regions(spark, sf001)))
    scored = models.shipping_days_model(details)
    train = models.shipping_examples(details).where(
        F.col("order_date") < F.lit(models.SHIPPING_SPLIT_DATE))
    mean = train.agg(F.avg("days")).first()[0]
    mae, base = scored.agg(F.avg(F.abs(F.col("actual_days") - F.col("predicted_days"))),
                           F.avg(F.abs(F.col("actual_days") - F.lit(mean)))).first()
    assert mae <= 0.9 * base
    repeat = models.repeat_purchase_model(grain)
    held = repeat.where(models.is_holdout("customer_id")).withColumn(
        "label", F.col("label").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability",
                                        labelCol="label").evaluate(held)
    assert auc >= 0.65
    assert repeat.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_models_train_on_parts_of_bounded_size(spark, monkeypatch):
    class Seen(Exception):
        pass

    def fit(self, rows):
        raise Seen(max(n for _, n in rows.groupBy(F.spark_partition_id()).count().collect()))

    monkeypatch.setattr(models.Pipeline, "fit", fit)
    monkeypatch.setattr(models, "TASK_ROWS", 100, raising=False)
    orders = spark.range(2000).coalesce(1).selectExpr(
        "concat(id, 'x') order_id", "concat(id, 'x') customer_id", "date'2024-01-01' order_date",
        "date'2024-01-05' shipping_date", "2 item_count", "'south' region", "'Shipped' status", "1.5D total_amount")
    for train in (models.shipping_days_model, models.repeat_purchase_model):
        with pytest.raises(Seen) as seen:
            train(orders)
        assert seen.value.args[0] <= 110
