"""Newest document per business key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def newest_per_key(df: DataFrame, key: str, order_by: str, columns: list[str] | None = None,
                   drop_null_keys: bool = True) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_by`` value.

    Implemented as a ``max_by`` aggregate, which Spark partially aggregates on
    the map side, so a key with many versions (or a hot key holding a large
    share of the rows) is reduced to one row per input partition before the
    shuffle. A NULL ``order_by`` is the oldest. Rows equal in ``order_by`` must
    be copies of each other, which holds for document ids.
    """
    columns = [c for c in (columns or df.columns) if c != key]
    if order_by not in columns:
        columns = [order_by] + columns
    src = df.where(F.col(key).isNotNull()) if drop_null_keys else df
    return (src.groupBy(key)
            .agg(F.max_by(F.struct(*columns), F.struct(order_by)).alias("_newest"))
            .select(key, *[F.col(f"_newest.{c}").alias(c) for c in columns]))
