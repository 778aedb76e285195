"""Declared schemas of the star schema's tables.

Schemas are fixed and applied on every read: no inference, so a file that
drifts from its declared schema fails loudly or, for CSV, is quarantined instead of
silently changing column types.
"""

from pyspark.sql import types as T

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price", T.LongType()),
    ]
)

SELLERS = T.StructType(
    [
        T.StructField("seller_id", T.LongType()),
        T.StructField("seller_name", T.StringType()),
        T.StructField("daily_target", T.LongType()),
    ]
)

SALES_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("seller_id", T.LongType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("num_pieces_sold", T.LongType()),
        T.StructField("bill_raw_text", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

SALES_FEED = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Records of the feed's CSV files, in header order.  The header names the date
# column ``date``; ingest renames it to ``sale_date``.
FEED_RECORD = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("seller_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("num_pieces_sold", T.LongType()),
        T.StructField("bill_raw_text", T.StringType()),
    ]
)

FEED_HEADER = ",".join(f.name for f in FEED_RECORD.fields)

# Sales as the generator stages them (the original layout, with ``date``).
GENERATED_SALES = FEED_RECORD

# Ingested feed records in the sales table's column names.
SALES_RECORD = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("seller_id", T.LongType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("num_pieces_sold", T.LongType()),
        T.StructField("bill_raw_text", T.StringType()),
    ]
)

TABLES = {
    "products": PRODUCTS,
    "sellers": SELLERS,
    "sales_orders": SALES_ORDERS,
    "sales_feed": SALES_FEED,
    "resent_feed": SALES_FEED,
}
