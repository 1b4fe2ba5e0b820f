"""Declared schemas. Every hop reads with a fixed schema; nothing is inferred."""

from pyspark.sql import types as T

# The client's wire record: six fields, in this order.
RECORD_FIELDS = ["type", "timestamp", "customer", "cart", "product", "productlist"]

# The five event types the client sends.
LOGIN = "login"
ADDED = "productAdded"
REMOVED = "productRemoved"
BUY = "cartBuy"
DISCARD = "cartDiscard"
EVENT_TYPES = [LOGIN, ADDED, REMOVED, BUY, DISCARD]
TERMINAL_TYPES = [BUY, DISCARD]

EVENT = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("customer", T.IntegerType()),
    T.StructField("cart", T.LongType()),
    T.StructField("product", T.StringType()),
    T.StructField("productlist", T.StringType()),
])

# Archived event: the record plus its delivery sequence number and arrival time.
ARCHIVED_EVENT = T.StructType(EVENT.fields + [
    T.StructField("seq", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
])
ARCHIVED_COLUMNS = [f.name for f in ARCHIVED_EVENT.fields]

# Hourly cart summary as staged in headerless CSV (nine fields, the last a placeholder).
STAGING = T.StructType([
    T.StructField("customer", T.IntegerType()),
    T.StructField("cart", T.LongType()),
    T.StructField("duration", T.LongType()),
    T.StructField("buy", T.BooleanType()),
    T.StructField("added", T.LongType()),
    T.StructField("removed", T.LongType()),
    T.StructField("thinking", T.LongType()),
    T.StructField("cartstart", T.LongType()),
    T.StructField("cartstarttime", T.StringType()),
])

# Warehouse cart table: one row per cart per arrival hour, no key.
WAREHOUSE = T.StructType([
    T.StructField("customer", T.IntegerType()),
    T.StructField("cart", T.LongType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("buy", T.StringType()),
    T.StructField("added", T.IntegerType()),
    T.StructField("removed", T.IntegerType()),
    T.StructField("thinking", T.IntegerType()),
    T.StructField("cartstart", T.LongType()),
    T.StructField("cartstarttime", T.TimestampType()),
])
WAREHOUSE_COLUMNS = [f.name for f in WAREHOUSE.fields]

# ML feature rows as written to headerless CSV (eleven fields, in this order).
FEATURES = T.StructType([
    T.StructField("customer", T.IntegerType()),
    T.StructField("cart", T.LongType()),
    T.StructField("duration", T.LongType()),
    T.StructField("buy", T.BooleanType()),
    T.StructField("added", T.LongType()),
    T.StructField("removed", T.LongType()),
    T.StructField("thinking", T.LongType()),
    T.StructField("productsadded", T.StringType()),
    T.StructField("productsremoved", T.StringType()),
    T.StructField("productlist", T.StringType()),
    T.StructField("timestamp", T.LongType()),
])
FEATURE_COLUMNS = [f.name for f in FEATURES.fields]
NUMERIC_INPUTS = ["customer", "duration", "added", "removed", "thinking", "timestamp"]
LIST_INPUTS = ["productsadded", "productsremoved", "productlist"]

# A scoring request: the feature columns without the label, every field as text.
REQUEST_FIELDS = [c for c in FEATURE_COLUMNS if c != "buy"]
