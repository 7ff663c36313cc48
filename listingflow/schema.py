"""The one declaration of the listing record and of the tables around it."""

from pyspark.sql import types as T

# The nine listing fields in the order producers, readers and the store use.
LISTING_FIELDS = [
    "model", "year", "price", "transmission", "mileage",
    "fuelType", "tax", "mpg", "engineSize",
]

# Fields written as text, as 4-byte floats and as 8-byte doubles.
TEXT_FIELDS = ["model", "year", "transmission", "fuelType"]
FLOAT_FIELDS = ["price", "mpg", "engineSize"]
DOUBLE_FIELDS = ["mileage", "tax"]
NUMBER_FIELDS = ["price", "mileage", "tax", "mpg", "engineSize"]

# Text fields that must be present for a record to be stored (model is
# checked on its own, before these).
REQUIRED_TEXT_FIELDS = ["year", "transmission", "fuelType"]

# Spelling of mileage used by the original producer; accepted on input.
MILEAGE_ALIAS = "milleage"

# Columns making up the composite row key, in key order.
KEY_FIELDS = ["model", "price", "mileage"]
ROWKEY_PREFIX = "rowkey."

# Rejection reasons, in the order they are tested.
BAD_JSON = "bad_json"
BAD_NUMBER = "bad_number"
NULL_MODEL = "null_model"
NULL_STRING = "null_string"

FIELD_TYPES = {
    "model": T.StringType(), "year": T.StringType(), "price": T.FloatType(),
    "transmission": T.StringType(), "mileage": T.DoubleType(),
    "fuelType": T.StringType(), "tax": T.DoubleType(), "mpg": T.FloatType(),
    "engineSize": T.FloatType(),
}

LISTING_SCHEMA = T.StructType(
    [T.StructField(f, FIELD_TYPES[f]) for f in LISTING_FIELDS])

# The keyed table as readers see it: the row key, then the nine fields.
TABLE_COLUMNS = ["rowkey"] + LISTING_FIELDS
TABLE_SCHEMA = T.StructType(
    [T.StructField("rowkey", T.StringType())] + list(LISTING_SCHEMA.fields))

# A consumed record, as a Kafka source delivers it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Position of a record in the topics; it identifies the record, and its
# order (after the broker time) decides which write is the last one.
MESSAGE_ID = ["topic", "partition", "offset"]
MESSAGE_ORDER = ["timestamp", "topic", "partition", "offset"]

# A landed CSV line.
LINE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("file_mtime", T.TimestampNTZType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])
LINE_ID = ["file_path", "line_no"]
LINE_ORDER = ["file_mtime", "file_path", "line_no"]

# One stored cell version of the wide-column export.
CELL_SCHEMA = T.StructType([
    T.StructField("rowkey", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("version", T.TimestampNTZType()),
])
CELL_FAMILY = "cf"

STOCK_SCHEMA = T.StructType([
    T.StructField("index", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("closeUSD", T.DoubleType()),
])

# A record published from a landed file: its origin stands in the headers.
FILE_MESSAGE_SCHEMA = T.StructType(list(MESSAGE_SCHEMA.fields) + [
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])))])

# Input tables by name, with the schema each is read under.
TABLES = {
    "listing_messages": MESSAGE_SCHEMA,
    "listing_file_messages": FILE_MESSAGE_SCHEMA,
    "listing_lines": LINE_SCHEMA,
    "car_listings": TABLE_SCHEMA,
    "listing_cells": CELL_SCHEMA,
    "stocktrades": STOCK_SCHEMA,
}
