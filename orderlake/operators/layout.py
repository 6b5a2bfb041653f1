"""File layout: clustering a table so that filters skip most files.

Clustering by one column is a range repartition followed by a sort within
each partition; each partition becomes one file whose column range overlaps
no other file's range except at a shared boundary value, so Parquet min/max
statistics let a filter on the column skip every other file.

For several columns each value is mapped to a rank bucket from sampled
quantile boundaries and the bucket bits are interleaved into a Z-order value,
which is then range-partitioned and sorted the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Z_BITS_PER_COLUMN = 8


SAMPLE_VALUES = 20_000


def _boundaries(df: DataFrame, col: str, buckets: int) -> list:
    """Sorted quantile boundaries of a column, from a bounded sample.

    Numeric columns use Spark's quantile sketch; other orderable columns take
    a random sample of at most about ``SAMPLE_VALUES`` values to the driver.
    """
    values = df.select(col).where(F.col(col).isNotNull())
    qs = [i / buckets for i in range(1, buckets)]
    if dict(df.dtypes)[col] in ("int", "bigint", "double", "float", "smallint", "tinyint"):
        return sorted(set(values.stat.approxQuantile(col, qs, 0.001)))
    total = values.count()
    if total == 0:
        return []
    fraction = min(1.0, SAMPLE_VALUES / total)
    sample = sorted(r[0] for r in values.sample(False, fraction, seed=17).collect())
    if not sample:
        return []
    return sorted(set(sample[min(len(sample) - 1, int(q * len(sample)))] for q in qs))


def z_value(df: DataFrame, columns: list[str], bits: int = Z_BITS_PER_COLUMN) -> Column:
    """Interleaved quantile-bucket bits of several orderable columns."""
    buckets = []
    for c in columns:
        bounds = _boundaries(df, c, 1 << bits)
        if bounds:
            arr = F.array(*[F.lit(b) for b in bounds])
            value = F.col(c)
            b = F.coalesce(F.size(F.filter(arr, lambda x: x < value)), F.lit(0))
        else:
            b = F.lit(0)
        buckets.append(b.cast("long"))
    z = F.lit(0).cast("long")
    for bit in range(bits):
        for i, b in enumerate(buckets):
            z = z.bitwiseOR(F.shiftleft(F.shiftright(b, bit).bitwiseAND(F.lit(1)),
                                        bit * len(buckets) + i))
    return z


def cluster_by(df: DataFrame, columns: list[str], num_files: int | None = None) -> DataFrame:
    """Rows of ``df`` arranged into range-clustered partitions, one file each when written.

    Without ``num_files`` Spark sizes the partitions by the data it finds.
    """
    def ranged(rows: DataFrame, key: str) -> DataFrame:
        dealt = rows.repartitionByRange(num_files, key) if num_files else rows.repartitionByRange(key)
        return dealt.sortWithinPartitions(key)

    if len(columns) == 1:
        return ranged(df, columns[0])
    return ranged(df.withColumn("_z", z_value(df, columns)), "_z").drop("_z")
