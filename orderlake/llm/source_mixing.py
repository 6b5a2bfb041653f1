"""Interleaving documents of several sources so that every stretch has the target weights.

The documents of each source are cut into equal blocks. With a share w of all
slots, block i of a source is released at i / w and due at (i + 1) / w, from the
exact weight and the running block number. Each slot takes the released block
with the earliest deadline, which keeps every source within less than one block
of its share at any point (proportionate fairness).

No document is dropped or repeated: when a source runs out, the others share its
slots by their weights, and time runs faster for them. There are at most
``MOST_BLOCKS`` blocks and one more for each source, so the plan stays small:
beyond 8 rows for each, blocks grow with the corpus.

A null source is a source of its own. Sources without a weight get weight 0 and
come after all others. Repeated rows are documents of their own.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm import text as tx

BLOCK = 8
MOST_BLOCKS = 1 << 18
BUCKET_ROWS = 20_000
_ROUNDING = 1e-9


def fair_order(blocks: dict[str, int], weights: dict[str, float]) -> list[str]:
    """The source of each slot; ``blocks`` gives the sources' numbers of blocks.

    Times are counted per unit of weight: while the weights of the sources that
    are not used up add to W, one slot takes 1 / W.
    """
    live = sorted(s for s, n in blocks.items() if n and weights.get(s, 0) > 0)
    ends = sorted((blocks[s] / weights[s], weights[s]) for s in live)
    shares = np.cumsum([w for _, w in reversed(ends)])[::-1].tolist()  # W from each end on
    waiting, ready = [(0.0, s, 0) for s in live], []
    now, gone, order = 0.0, 0, []
    for _ in range(sum(blocks[s] for s in live)):
        left = 1.0  # of this slot
        while gone < len(ends) and (ends[gone][0] - now) * shares[gone] <= left:
            left -= (ends[gone][0] - now) * shares[gone]
            now, gone = ends[gone][0], gone + 1
        now = now + left / shares[gone] if gone < len(ends) else math.inf
        while waiting and (waiting[0][0] < now * (1 - _ROUNDING) or not ready):
            _, s, i = heapq.heappop(waiting)
            heapq.heappush(ready, ((i + 1) / weights[s], s, i))
        _, s, i = heapq.heappop(ready)
        order.append(s)
        if i + 1 < blocks[s]:
            heapq.heappush(waiting, ((i + 1) / weights[s], s, i + 1))
    rest = {s: n for s, n in blocks.items() if n and weights.get(s, 0) <= 0}
    return order + (fair_order(rest, dict.fromkeys(rest, 1.0)) if rest else [])


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, block: int = BLOCK) -> DataFrame:
    """All columns of ``docs`` plus ``position``, the place in the mix (unique, with small gaps).

    ``weights`` gives the target weight of each source; by default the square
    root of its number of documents, which lifts small sources. ``block`` is the
    least number of documents in a block.
    """
    tx.prepare(docs.sparkSession)
    columns = [f"`{c}`" for c in docs.columns if c.lower() != "position"]
    name = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("null")).alias("_source")
    rows = docs.select(*columns, name, F.xxhash64("doc_id").alias("_order"))
    sizes = {r[0]: r[1] for r in rows.groupBy("_source").count().collect()}
    target = ({s: math.sqrt(n) for s, n in sizes.items()} if weights is None
              else {f"={s}" if s is not None else "null": w for s, w in weights.items()})
    block = max(block, -(-sum(sizes.values()) // MOST_BLOCKS))
    order = fair_order({s: -(-n // block) for s, n in sizes.items()}, target)
    done, numbers = dict.fromkeys(sizes, 0), []
    for s in order:
        numbers.append(done[s])
        done[s] += 1
    plan = docs.sparkSession.createDataFrame(pa.table({
        "_source": pa.array(order, pa.string()), "_block": pa.array(numbers, pa.int64()),
        "_slot": pa.array(range(len(order)), pa.int64())}))

    # Number the documents of each source: within buckets of a hash, then across buckets.
    n_buckets = 1 + sum(sizes.values()) // BUCKET_ROWS
    rows = rows.withColumn("_bucket", F.pmod("_order", F.lit(n_buckets)).cast("int"))
    counts = rows.groupBy("_source", "_bucket").count()
    before = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("_source", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_source", "_bucket").orderBy("_order", "doc_id")
    rows = (rows.withColumn("_number", F.row_number().over(within) - 1).join(counts, ["_source", "_bucket"])
            .withColumn("_number", F.col("_number") + F.col("_before"))
            .withColumn("_block", F.floor(F.col("_number") / block)))
    return (rows.join(F.broadcast(plan), ["_source", "_block"])  # the plan's size is bounded
            .select(*columns, (F.col("_slot") * block + F.col("_number") % block).alias("position")))


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document of the folder in a mix by the square roots of the source sizes."""
    docs = tx.read_table(spark, folder, "documents")
    return mix_sources(docs.select("doc_id", "source")).select("doc_id", "source", "position")
