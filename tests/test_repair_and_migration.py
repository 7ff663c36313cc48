"""Repaired numbers, reprocessed lines, and the merge of cells and messages."""

import json
import struct

import pytest
from pyspark.sql import functions as F

from listingflow.functions import repaired_number
from listingflow.plans import cell_queries
from listingflow.schema import CELL_SCHEMA, LISTING_FIELDS, MESSAGE_SCHEMA
from helpers import rows

NUMBERS = {
    "12": "12", "£12345": "12345", " 12,345 ": "12345", "1,234,567.5": "1234567.5", "12,34": "12,34", "1234,567": "1234,567", "n/a": "n/a", "-": "-",
    "€ 9.5": "9.5", " 7 €": "7", "": "", "1,234,56": "1,234,56", "$-1,000": "-1000", "1 000": "1 000", "£": "£", "POA": "POA", None: None,
}


def test_repaired_numbers(spark):
    df = spark.createDataFrame([(t,) for t in NUMBERS], "text string")
    assert {r[0]: r[1] for r in df.select("text", repaired_number("text")).collect()} == NUMBERS


def test_cells_and_messages_merge_by_field(spark, tmp_path):
    body = {"model": "A", "year": "2019", "price": 10, "mileage": 5, "transmission": "Manual", "fuelType": "Petrol", "tax": 7}  # made-up records
    messages = [(json.dumps(body), 1, "2026-01-02"), (json.dumps(body | {"tax": 8}), 2, "2026-01-04"), ("{", 3, "2026-01-05")]
    df = spark.createDataFrame(messages, "value string, offset long, at string").select(
        F.lit(None).cast("string").alias("key"), "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"), "offset",
        F.col("at").cast("timestamp_ntz").alias("timestamp"), F.lit(1).alias("timestampType"))
    df.select(*MESSAGE_SCHEMA.names).write.parquet(str(tmp_path / "listing_messages.parquet"))
    key = "rowkey.A.10.0.5.0"
    cells = [(key, "cf", "year", b"2020", "2026-01-05"), (key, "cf", "tax", struct.pack(">d", 9), "2026-01-04"), (key, "cf", "mpg", b"wrong length", "2026-01-06"),
             (key, "cf", "fuelType", b"Diesel", "2026-01-03"), (key, "meta", "model", b"Z", "2026-02-01"), ("old", "cf", "milleage", struct.pack(">d", 4), "2026-01-01")]
    df = spark.createDataFrame([(*c[:3], bytearray(c[3]), c[4]) for c in cells], "rowkey string, family string, qualifier string, value binary, at string")
    df.withColumn("version", F.col("at").cast("timestamp_ntz")).select(*CELL_SCHEMA.names).write.parquet(str(tmp_path / "listing_cells.parquet"))
    found = {r.rowkey: [r[f] for f in LISTING_FIELDS] for r in cell_queries.migrate_store_to_table(spark, str(tmp_path)).collect()}
    assert found == {key: ["A", "2020", 10.0, "Manual", 5.0, "Petrol", 8.0, None, 0.0], "old": [None] * 4 + [4.0] + [None] * 4}


@pytest.mark.parametrize("query", [cell_queries.migrate_store_to_table])
def test_whole_tables(spark, small, query):
    found = rows(query(spark, small))
    assert found and len({r[:1] if query is cell_queries.migrate_store_to_table else r[:2] for r in found}) == len(found)
