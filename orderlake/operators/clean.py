"""Flattening and cleaning operators for the silver layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.expressions import strict_date


def items_array(ids="item_product_ids", quantities="item_quantities",
                prices="item_unit_prices"):
    """The three parallel item lists zipped into one array of item structs.

    A NULL element (NULL in all three lists) becomes a struct of NULLs. A list
    that is NULL while another is not counts as all-NULL fields, so the items
    are as many as the longest list; three NULL lists give no items.
    """
    def listed(c, element_type):
        return F.coalesce(F.col(c), F.array().cast(f"array<{element_type}>"))
    return F.arrays_zip(listed(ids, "string").alias("product_id"),
                        listed(quantities, "int").alias("quantity"),
                        listed(prices, "double").alias("unit_price"))


def explode_items(df: DataFrame, keep: list[str], with_position: bool = False,
                  ids="item_product_ids", quantities="item_quantities",
                  prices="item_unit_prices") -> DataFrame:
    """One row per item element with the ``keep`` columns repeated.

    NULL or empty item lists emit nothing (an inner explode). With
    ``with_position`` a 1-based ``line_no`` is added.
    """
    zipped = items_array(ids, quantities, prices)
    if with_position:
        exploded = df.select(*keep, F.posexplode(zipped).alias("pos", "item"))
        return exploded.select(*keep, (F.col("pos") + 1).cast("int").alias("line_no"),
                               "item.product_id", "item.quantity", "item.unit_price")
    exploded = df.select(*keep, F.explode(zipped).alias("item"))
    return exploded.select(*keep, "item.product_id", "item.quantity", "item.unit_price")


def cast_dates(df: DataFrame, columns: list[str]) -> DataFrame:
    """Convert date text in place; anything but a real yyyy-MM-dd day becomes NULL."""
    return df.withColumns({c: strict_date(c) for c in columns})


def fill_numeric_nulls(df: DataFrame, value: float = 0) -> DataFrame:
    """Replace NULL and NaN in top-level numeric columns only."""
    return df.na.fill(value)


def dedup_rows(df: DataFrame) -> DataFrame:
    """Keep rows that are equal in every column once."""
    return df.distinct()


def filter_status(df: DataFrame, status: str, column: str = "status") -> DataFrame:
    """Rows whose status matches exactly (case- and space-sensitive)."""
    return df.where(F.col(column) == F.lit(status))
