"""Odd inputs are rejected or passed over, and each record is parsed once."""

import io
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from listingflow.functions.numbers import number_from_text
from listingflow.sources import decode_messages
from listingflow.sources.cells import cells_to_rows


def test_a_number_followed_by_a_line_separator_is_no_number(spark):
    df = spark.createDataFrame([("1.0",), ("1.0\u2028",), ("1.0\n",)], "t string")
    assert [r[0] for r in df.select(number_from_text("t", "double")).collect()] == [1.0, None, None]


def test_text_after_the_json_object_is_rejected(spark):
    # made-up bodies: one object, then objects followed by something else
    body = '{"model":"A","year":"2020","price":1,"transmission":"M","milleage":2,"fuelType":"P"}'
    bodies = [body, f" {body}\n", body + " junk", body + body, body + "]", body + "}", f"{body},{body}", f"{body},{{}}",
              body + ",", f"[{body}]", body[:-1], "", " ", "null", "7", None]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "n int, value string")
    assert {r.n for r in decode_messages(df).where("reason is null").collect()} == {0, 1}
    assert {r.reason for r in decode_messages(df).where("n > 1").collect()} == {"bad_json"}


def test_text_cells_that_are_not_utf8_are_read(spark):
    df = spark.createDataFrame([("k", "cf", "model", b"A\xff")], "rowkey string, family string, qualifier string, value binary")
    row = cells_to_rows(df.withColumn("version", F.lit("2026-01-01").cast("timestamp_ntz"))).first()
    assert row.model == "A\ufffd" and row.price is None
