"""Column expressions: number text, byte codecs, CSV splitting."""

import math
import struct

from pyspark.sql import functions as F

from listingflow.functions import (
    double_from_bytes, double_to_bytes, float_from_bytes, float_to_bytes, java_text,
    
)


def test_java_number_text(spark):
    df = spark.createDataFrame([(18500.0, 21000.0), (16777217.0, 1e7), (27000.5, 0.0),
                                (53.3, 1e-4)], "f float, d double")
    got = [tuple(r) for r in df.select(java_text("f"), java_text("d")).collect()]
    assert got == [("18500.0", "21000.0"), ("1.6777216E7", "1.0E7"),
                   ("27000.5", "0.0"), ("53.3", "1.0E-4")]


def test_cell_byte_vectors(spark):
    # expected bytes are those of Python's struct module
    df = spark.createDataFrame([(18500.0, 21000.0), (53.3, -1.3), (-1.3, 0.0), (0.0, None)],
                               "f float, d double")
    got = df.select(F.hex(float_to_bytes("f")), F.hex(double_to_bytes("d"))).collect()
    want = [(struct.pack(">f", f).hex().upper(), None if d is None else struct.pack(">d", d).hex().upper())
            for f, d in [(18500.0, 21000.0), (53.3, -1.3), (-1.3, 0.0), (0.0, None)]]
    assert [tuple(r) for r in got] == want


def test_byte_decoding_round_trips_special_values(spark):
    floats = [0.0, -0.0, 1.4e-45, 3.4028235e38, float("inf"), float("-inf"), 1e-40, 18500.0, 53.3]
    doubles = [0.0, -0.0, 5e-324, 1.7976931348623157e308, float("inf"), -1.3, 1e-310, 21000.0]
    fb = [(bytearray(struct.pack(">f", x)),) for x in floats]
    db = [(bytearray(struct.pack(">d", x)),) for x in doubles]
    got_f = [r[0] for r in spark.createDataFrame(fb, "b binary").select(float_from_bytes("b")).collect()]
    got_d = [r[0] for r in spark.createDataFrame(db, "b binary").select(double_from_bytes("b")).collect()]
    for a, b in zip(got_f, floats):
        assert struct.pack(">f", a) == struct.pack(">f", b)
    for a, b in zip(got_d, doubles):
        assert struct.pack(">d", a) == struct.pack(">d", b)
    nan = spark.createDataFrame([(bytearray(struct.pack(">f", float("nan"))),)], "b binary")
    assert math.isnan(nan.select(float_from_bytes("b")).first()[0])


def test_wrong_length_bytes_decode_to_null(spark):
    df = spark.createDataFrame([(bytearray(b"18500"),), (bytearray(b"\x00\x00\x00"),), (None,)], "b binary")
    assert [r[0] for r in df.select(float_from_bytes("b")).collect()] == [None, None, None]
    assert [r[0] for r in df.select(double_from_bytes("b")).collect()] == [None, None, None]
