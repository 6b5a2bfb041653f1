"""Streaming jobs: restarts from a checkpoint and replayed batches change nothing."""

from pyspark.sql import functions as F

from orderlake.session import scratch_path
from orderlake.sources import tables
from orderlake.streaming.current_orders import CurrentOrdersSync


def test_replayed_and_split_batches_give_same_state(spark, sf0001):
    docs = tables.order_docs(spark, sf0001)
    events = tables.order_changes(spark, sf0001).dropDuplicates(["change_id"])
    whole = CurrentOrdersSync(spark, scratch_path(spark, "test-sync-whole"))
    whole.initialize(docs)
    whole.apply(events, 0)
    split = CurrentOrdersSync(spark, scratch_path(spark, "test-sync-split"))
    split.initialize(docs)
    late, early = events.randomSplit([0.5, 0.5], seed=5)
    split.apply(late, 0)       # arrival order differs from source order
    split.apply(early, 1)
    split.apply(early, 1)      # a replayed batch
    a, b = whole.current_orders(), split.current_orders()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    sa = {r[0]: r[1] for r in whole.status_counts().collect()}
    sb = {r[0]: r[1] for r in split.status_counts().collect()}
    assert sa == sb
    assert sum(sa.values()) == a.count()
    assert whole.order_lines().exceptAll(split.order_lines()).count() == 0
    assert split.current_orders().where(F.col("order_id").isNull()).count() == 0
