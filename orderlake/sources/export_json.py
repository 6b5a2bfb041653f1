"""Parsing of JSON export lines into order documents.

Each line is parsed once into Spark's VARIANT type (``try_parse_json``), which
keeps every value's JSON kind. The kind checks and the typed read under the
declared document schema both work on that one parse, inside the JVM.

The parser stops after the first value of a text. So each line is parsed as the
first element of an array with a marker behind it: the marker is found only if
the line is exactly one value, with any JSON white space around it.

A line is *good* when its text is exactly one JSON object with a non-empty
string ``order_id`` and every other known field present and not null has its
declared kind. Bad lines get the first reason that applies:

  not_json          not one JSON value (truncated, empty, error text, a byte-order mark)
  not_object        JSON, but not an object (null, arrays, scalars)
  missing_order_id  no non-empty string order_id
  bad_type          a known field of the wrong JSON kind
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The declared document schema used to read good lines (VARIANT cast target).
EXPORT_DOC_DDL = (
    "struct<_id: struct<`$oid`: string>, customer_id: string, "
    "items: array<struct<product_id: string, quantity: int, unit_price: double>>, "
    "order_date: string, order_id: string, shipping_date: string, status: string, "
    "total_amount: double>"
)

INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
FLOAT_KINDS = ("DOUBLE", "FLOAT")
STRING_FIELDS = ("customer_id", "order_date", "shipping_date", "status")

END_MARK = "end of line"

REASONS = ("not_json", "not_object", "missing_order_id", "bad_type")


def _kind(v: Column, path: str) -> Column:
    """JSON kind of the value at ``path``: NULL when absent, VOID when null."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _is_number(kind: Column) -> Column:
    return kind.isin(*INTEGER_KINDS, *FLOAT_KINDS) | kind.startswith("DECIMAL")


def _missing(kind: Column) -> Column:
    return kind.isNull() | (kind == "VOID")


def _item_ok(e: Column) -> Column:
    """An items element: null, or an object whose known fields have their kinds."""
    ekind = F.schema_of_variant(e)
    pk = F.schema_of_variant(F.try_variant_get(e, "$.product_id", "variant"))
    qk = F.schema_of_variant(F.try_variant_get(e, "$.quantity", "variant"))
    uk = F.schema_of_variant(F.try_variant_get(e, "$.unit_price", "variant"))
    fits_int = F.try_variant_get(e, "$.quantity", "int").isNotNull()
    return (ekind == "VOID") | (
        ekind.startswith("OBJECT")
        & (_missing(pk) | (pk == "STRING"))
        & (_missing(qk) | (qk.isin(*INTEGER_KINDS) & fits_int))
        & (_missing(uk) | _is_number(uk)))


def classify_lines(lines: DataFrame, text: str = "line") -> DataFrame:
    """Adds ``_doc`` (VARIANT) and ``reason`` (NULL for good lines) to each line."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(f',"{END_MARK}"]')))
    # Unnesting a one-element array keeps the parse out of later filters, which would repeat it.
    parsed = lines.withColumn("_all", F.explode(F.array(wrapped)))
    marker = F.try_variant_get("_all", "$[1]", "string")
    parsed = parsed.withColumn("_doc", F.when(marker == END_MARK, F.try_variant_get("_all", "$[0]", "variant"))) \
        .drop("_all")
    doc = F.col("_doc")
    kind = F.schema_of_variant(doc)
    is_object = kind.startswith("OBJECT")
    order_id_kind = _kind(doc, "$.order_id")
    has_order_id = (order_id_kind == "STRING") & \
        (F.try_variant_get(doc, "$.order_id", "string") != "")
    id_kind = _kind(doc, "$._id")
    oid_kind = _kind(doc, "$._id['$oid']")
    id_ok = _missing(id_kind) | (id_kind.startswith("OBJECT") & (oid_kind == "STRING"))
    strings_ok = F.lit(True)
    for name in STRING_FIELDS:
        k = _kind(doc, f"$.{name}")
        strings_ok = strings_ok & (_missing(k) | (k == "STRING"))
    total_kind = _kind(doc, "$.total_amount")
    total_ok = _missing(total_kind) | _is_number(total_kind)
    items_kind = _kind(doc, "$.items")
    items = F.try_variant_get(doc, "$.items", "array<variant>")
    items_ok = _missing(items_kind) | (items_kind.startswith("ARRAY")
                                       & F.forall(items, _item_ok))
    reason = (F.when(doc.isNull(), F.lit("not_json"))
              .when(~is_object, F.lit("not_object"))
              .when(~F.coalesce(has_order_id, F.lit(False)), F.lit("missing_order_id"))
              .when(~F.coalesce(id_ok & strings_ok & total_ok & items_ok, F.lit(False)),
                    F.lit("bad_type")))
    return parsed.withColumn("reason", reason)


def read_documents(classified: DataFrame) -> DataFrame:
    """The order_docs columns of good lines, read under the declared schema."""
    good = classified.where(F.col("reason").isNull())
    d = F.try_variant_get(F.col("_doc"), "$", EXPORT_DOC_DDL)
    typed = good.withColumn("_d", d)
    items = F.col("_d.items")
    return typed.select(
        F.col("_d._id.`$oid`").alias("_id"),
        F.col("_d.customer_id").alias("customer_id"),
        F.transform(items, lambda e: e["product_id"]).alias("item_product_ids"),
        F.transform(items, lambda e: e["quantity"]).alias("item_quantities"),
        F.transform(items, lambda e: e["unit_price"]).alias("item_unit_prices"),
        F.col("_d.order_date").alias("order_date"),
        F.col("_d.order_id").alias("order_id"),
        F.col("_d.shipping_date").alias("shipping_date"),
        F.col("_d.status").alias("status"),
        F.col("_d.total_amount").alias("total_amount"),
        *[c for c in classified.columns if c not in ("_doc", "reason", "line")],
    )
