"""Reusable Column expressions.

Everything here is a composition of built-in Spark functions, so it stays
inside whole-stage code generation and is evaluated next to the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "CANONICAL_STATUSES", "FULFILLED_STATUSES", "ISO_DATE_PATTERN",
    "as_col", "strict_date", "oid_time", "oid_seconds", "utc_date", "utc_midnight", "full_name", "days_between",
    "tenure_days", "is_fulfilled", "safe_ratio", "zero_if_missing",
    "canonical_status", "normalized_state", "normalized_email", "month_start",
    "months_between_starts", "items_quantity_sum", "items_line_sum",
]

# The five status spellings the order system emits.
CANONICAL_STATUSES = ("Completed", "Shipped", "Pending", "Processing", "Cancelled")
# Statuses that count an order as fulfilled.
FULFILLED_STATUSES = ("Shipped", "Completed")
# Dates are accepted only in this exact text form.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c) -> Column:
    """DATE when the text is exactly yyyy-MM-dd naming a real day, else NULL.

    Junk such as ``N/A``, ``15/08/2023`` or ``2023-02-30`` becomes NULL instead
    of failing the job or being guessed at.
    """
    c = as_col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def oid_time(oid) -> Column:
    """Insert time encoded in a document id: its first 8 hex digits, in seconds."""
    return F.timestamp_seconds(oid_seconds(oid))


def oid_seconds(oid) -> Column:
    """Seconds since 1970-01-01 UTC encoded in the first 8 hex digits of an oid."""
    return F.conv(F.substring(as_col(oid), 1, 8), 16, 10).cast("bigint")


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(as_col(ts)) / F.lit(86400)).cast("int"))


def utc_midnight(d) -> Column:
    """The instant a calendar date starts in UTC."""
    return F.timestamp_seconds(F.unix_date(as_col(d)).cast("bigint") * F.lit(86400))


def full_name(first, last) -> Column:
    """First and last name joined by one space; NULL parts are skipped."""
    return F.concat_ws(" ", as_col(first), as_col(last))


def days_between(start, end) -> Column:
    """Signed whole days from ``start`` to ``end``; NULL if either is NULL."""
    return F.datediff(as_col(end), as_col(start))


def tenure_days(registered, as_of=None) -> Column:
    """Days from registration to ``as_of`` (a date string or Column), default today."""
    end = F.current_date() if as_of is None else (
        F.to_date(F.lit(as_of)) if isinstance(as_of, str) else as_of)
    return F.datediff(end, as_col(registered))


def is_fulfilled(status) -> Column:
    """True for exactly Shipped or Completed (case- and space-sensitive)."""
    return as_col(status).isin(*FULFILLED_STATUSES)


def safe_ratio(numerator, denominator, scale: float = 1.0) -> Column:
    """Floating division that yields NULL for a zero or NULL divisor."""
    ratio = F.try_divide(as_col(numerator).cast("double"), as_col(denominator).cast("double"))
    return ratio if scale == 1.0 else ratio * F.lit(scale)


def zero_if_missing(c) -> Column:
    """NULL and NaN become 0 (for double columns)."""
    c = as_col(c)
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)


def canonical_status(status) -> Column:
    """Trimmed, first letter upper case and the rest lower case."""
    t = F.trim(as_col(status))
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def normalized_state(state) -> Column:
    return F.upper(F.trim(as_col(state)))


def normalized_email(email) -> Column:
    """Trimmed and lower-cased; empty results become NULL."""
    e = F.lower(F.trim(as_col(email)))
    return F.when(e != "", e)


def month_start(d) -> Column:
    return F.trunc(as_col(d), "month")


def months_between_starts(start_month, end_month) -> Column:
    """Whole calendar months from one month start to another."""
    s, e = as_col(start_month), as_col(end_month)
    return ((F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))).cast("int")


def items_quantity_sum(quantities="item_quantities") -> Column:
    """Sum of an order's item quantities; NULL quantities, elements or lists add 0."""
    return F.coalesce(
        F.aggregate(as_col(quantities), F.lit(0).cast("bigint"),
                    lambda acc, q: acc + F.coalesce(q, F.lit(0)).cast("bigint")),
        F.lit(0).cast("bigint"))


def items_line_sum(quantities="item_quantities", prices="item_unit_prices") -> Column:
    """Sum of quantity * unit_price over an order's items, NULL parts as 0."""
    pairs = F.arrays_zip(as_col(quantities).alias("q"), as_col(prices).alias("p"))
    return F.coalesce(
        F.aggregate(pairs, F.lit(0.0),
                    lambda acc, e: acc + F.coalesce(e["q"], F.lit(0)).cast("double")
                    * F.coalesce(e["p"], F.lit(0.0))),
        F.lit(0.0))
