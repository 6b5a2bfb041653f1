"""Top-n per group with SQL rank semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n_by_rank(df: DataFrame, group_cols: list[str], value_col: str, n: int,
                  rank_col: str = "rank") -> DataFrame:
    """Rows whose rank by ``value_col`` (highest first) within the group is at most n.

    Ties share the lower rank and the next rank skips (1, 2, 2, 4), so every
    row tied within rank n is kept. The window is partitioned by the group
    columns, so each group is ranked in its own task; Spark's window
    group-limit optimisation keeps only the leading rows per group before the
    full sort.
    """
    spec = Window.partitionBy(*group_cols).orderBy(F.col(value_col).desc())
    return (df.withColumn(rank_col, F.rank().over(spec).cast("int"))
            .where(F.col(rank_col) <= n))
