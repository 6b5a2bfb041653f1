"""Declared schemas of the raw inputs.

Documents are read with these schemas rather than inferred ones, so a new
collection dump cannot silently change a column's type, and readers never need
a sampling pass over the source.
"""

from pyspark.sql.types import (
    ArrayType, DateType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)

# An order document with its items lifted to three parallel lists.
ORDER_DOC = StructType([
    StructField("_id", StringType()),
    StructField("customer_id", StringType()),
    StructField("item_product_ids", ArrayType(StringType())),
    StructField("item_quantities", ArrayType(IntegerType())),
    StructField("item_unit_prices", ArrayType(DoubleType())),
    StructField("order_date", StringType()),
    StructField("order_id", StringType()),
    StructField("shipping_date", StringType()),
    StructField("status", StringType()),
    StructField("total_amount", DoubleType()),
])

# A customer document with its address lifted to four columns.
CUSTOMER_DOC = StructType([
    StructField("_id", StringType()),
    StructField("address_street", StringType()),
    StructField("address_city", StringType()),
    StructField("address_state", StringType()),
    StructField("address_zip", StringType()),
    StructField("customer_id", StringType()),
    StructField("email", StringType()),
    StructField("first_name", StringType()),
    StructField("last_name", StringType()),
    StructField("phone", StringType()),
    StructField("registration_date", StringType()),
])

# One event of the orders collection's change feed; doc_ columns hold the full
# document after the change and are NULL for deletes.
ORDER_CHANGE = StructType([
    StructField("change_id", LongType()),
    StructField("op", StringType()),
    StructField("order_id", StringType()),
    StructField("cluster_time", TimestampType()),
    StructField("arrival_time", TimestampType()),
    StructField("doc_customer_id", StringType()),
    StructField("doc_item_product_ids", ArrayType(StringType())),
    StructField("doc_item_quantities", ArrayType(IntegerType())),
    StructField("doc_item_unit_prices", ArrayType(DoubleType())),
    StructField("doc_order_date", StringType()),
    StructField("doc_shipping_date", StringType()),
    StructField("doc_status", StringType()),
    StructField("doc_total_amount", DoubleType()),
])

# One line of a nightly JSON export file.
EXPORT_LINE = StructType([
    StructField("line_id", LongType()),
    StructField("file_name", StringType()),
    StructField("line_no", IntegerType()),
    StructField("line", StringType()),
])

# State code to census region lookup.
STATE_REGION = StructType([
    StructField("state_code", StringType()),
    StructField("region", StringType()),
])

# Nested item element, as the documents' source database stores it.
ITEM = StructType([
    StructField("product_id", StringType()),
    StructField("quantity", IntegerType()),
    StructField("unit_price", DoubleType()),
])

# The order document as exported to JSON: nested items and an {"$oid"} id.
ORDER_DOC_JSON = StructType([
    StructField("_id", StructType([StructField("$oid", StringType())])),
    StructField("customer_id", StringType()),
    StructField("items", ArrayType(ITEM)),
    StructField("order_date", StringType()),
    StructField("order_id", StringType()),
    StructField("shipping_date", StringType()),
    StructField("status", StringType()),
    StructField("total_amount", DoubleType()),
])

ORDER_DOC_COLUMNS = [f.name for f in ORDER_DOC.fields]
CUSTOMER_DOC_COLUMNS = [f.name for f in CUSTOMER_DOC.fields]
ORDER_CHANGE_COLUMNS = [f.name for f in ORDER_CHANGE.fields]

SHOP_CUSTOMER = StructType([
    StructField("shop_customer_id", LongType()),
    StructField("full_name", StringType()),
    StructField("email", StringType()),
    StructField("phone", StringType()),
    StructField("street", StringType()),
    StructField("zip", StringType()),
])

SHOP_PURCHASE = StructType([
    StructField("purchase_id", LongType()),
    StructField("shop_customer_id", LongType()),
    StructField("article_id", StringType()),
    StructField("purchased_on", DateType()),
])
