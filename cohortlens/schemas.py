"""Declared schemas of the raw order tables.

Tables are always read with these schemas, never inferred, so a file with a
drifting type fails loudly instead of silently changing a result.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

BUYERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_state", T.StringType()),
    T.StructField("first_order_date", T.TimestampNTZType()),
])

PURCHASES = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("order_purchase_timestamp", T.TimestampNTZType()),
    T.StructField("order_delivered_timestamp", T.TimestampNTZType()),
    T.StructField("order_estimated_delivery_date", T.TimestampNTZType()),
])

PURCHASE_LINES = T.StructType([
    T.StructField("order_item_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("freight_value", MONEY),
])

PAYMENTS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("payment_sequential", T.IntegerType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("payment_installments", T.IntegerType()),
    T.StructField("payment_value", MONEY),
])

REVIEWS = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("review_score", T.IntegerType()),
    T.StructField("review_comment", T.StringType()),
    T.StructField("review_creation_date", T.TimestampNTZType()),
    T.StructField("review_answer_timestamp", T.TimestampNTZType()),
])

#: Which product each line sold, and by which seller; kept by the catalogue, not the order export.
LINE_OFFERS = T.StructType([
    T.StructField("order_item_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("seller_id", T.StringType()),
])

SCHEMAS = {
    "buyers": BUYERS,
    "purchases": PURCHASES,
    "purchase_lines": PURCHASE_LINES,
    "payments": PAYMENTS,
    "reviews": REVIEWS,
    "line_offers": LINE_OFFERS,
}

# Key columns of each table: a row is identified by these values.
KEYS = {
    "buyers": ("customer_id",),
    "purchases": ("order_id",),
    "purchase_lines": ("order_item_id",),
    "payments": ("order_id", "payment_sequential"),
    "reviews": ("review_id",),
}

#: The order export's own tables.
TABLE_NAMES = tuple(KEYS)
