"""Decoding message bodies: leniency, reasons, defaults and keys."""

import datetime

from listingflow.schema import MESSAGE_SCHEMA
from listingflow.sources import decode_messages

BASE = ('{"model":"A Class","year":"2018","price":18500.0,"transmission":"Manual",'
        '"mileage":21000.0,"fuelType":"Petrol","tax":145.0,"mpg":53.3,"engineSize":1.3}')
KEY = "rowkey.A Class.18500.0.21000.0"

# made-up message bodies for the test: one per decoding rule
CASES = [
    (BASE, KEY),
    (BASE.replace('"mileage"', '"milleage"'), KEY),
    (BASE.replace('"price":18500.0', '"price":"18500"'), KEY),
    (BASE.replace('"year":"2018"', '"year":2018'), KEY),
    (BASE.replace('"model"', "model").replace('"year"', "year"), KEY),
    (BASE.replace("}", ',"colour":"black"}'), KEY),
    (BASE.replace(',"tax":145.0', ""), KEY),
    (BASE.replace('"tax":145.0', '"tax":null'), KEY),
    (BASE.replace('"model"', '"Model"'), "null_model"),
    (BASE.replace(',"fuelType":"Petrol"', ""), "null_string"),
    (BASE.replace('"price":18500.0', '"price":"n/a"'), "bad_number"),
    (BASE[:40], "bad_json"),
    ("", "bad_json"),
    (None, "bad_json"),
    ("null", "bad_json"),
    ("[" + BASE + "]", "bad_json"),
    (BASE.replace('"A Class"', '"A Class "'), "rowkey.A Class .18500.0.21000.0"),
    (BASE.replace('"price":18500.0', '"price":1.6777217E7'), "rowkey.A Class.1.6777216E7.21000.0"),
]


def made_up_messages(spark, bodies):
    t = datetime.datetime(2026, 1, 1)
    return spark.createDataFrame(
        [(None, b, "car-listings", 0, i, t, 1) for i, b in enumerate(bodies)], MESSAGE_SCHEMA)


def test_decoding_rules(spark):
    dec = decode_messages(made_up_messages(spark, [b for b, _ in CASES])).orderBy("offset").collect()
    assert [r.reason or r.rowkey for r in dec] == [want for _, want in CASES]


def test_defaults_and_types(spark):
    dec = decode_messages(made_up_messages(spark, [CASES[6][0], BASE])).orderBy("offset").collect()
    assert dec[0].tax == 0.0 and dec[1].tax == 145.0
    assert dec[1].year == "2018" and abs(dec[1].mpg - 53.3) < 1e-5
    rejected = decode_messages(made_up_messages(spark, ["null"])).first()
    assert rejected.model is None and rejected.rowkey is None and rejected.price is None


def test_json_round_trip(spark):
    from pyspark.sql import functions as F
    from listingflow.operators.messages import rows_to_json_messages
    from listingflow.schema import TABLE_SCHEMA
    # made-up listing rows for the test, with nulls and odd text
    rows = [("k1", "A Class", "2018", 18500.0, "Manual", 21000.0, "Petrol", 145.0, 53.3, 1.3),
            ("k2", "Ünïcode \"quoted\"", None, 16777216.0, "Auto", None, "Diesel", None, None, 2.0)]
    df = spark.createDataFrame(rows, TABLE_SCHEMA)
    msgs = rows_to_json_messages(df).orderBy("rowkey").collect()
    assert msgs[0].value == BASE
    assert '"price":1.6777216E7' in msgs[1].value and "year" not in msgs[1].value
    back = decode_messages(made_up_messages(spark, [m.value for m in msgs])).orderBy("offset").collect()
    assert back[0].rowkey == KEY
    assert back[1].reason == "null_string"
    assert back[1:] and back[1].model is None
    one = decode_messages(made_up_messages(spark, [msgs[1].value.replace('"transmission"', '"year":"2020","transmission"')]))
    r = one.first()
    assert r.model == 'Ünïcode "quoted"' and r.mileage == 0.0 and r.tax == 0.0
