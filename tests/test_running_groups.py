"""Running figures equal a full recount after every micro-batch."""

import pytest
from pyspark.sql import functions as F
from listingflow.schema import MESSAGE_SCHEMA
from listingflow.sources import read_table
from listingflow.streaming.running_groups import RunningGroups
from helpers import rows


def recount(table, *groups):
    return table.groupBy(*groups).agg(F.count("*").alias("number"), F.sum(F.col("price").cast("double")), F.max("price"))


def messages(spark, n, *bodies):
    """Made-up records of one batch; each body is (model, year, price, fuelType, mileage)."""
    text = '{"model":"%s","year":"%s","price":%s,"fuelType":"%s","mileage":%s,"transmission":"Manual"}'
    values = [(None, text % body, "cars", 0, n * 100 + i, None, 1) for i, body in enumerate(bodies)]
    stamped = spark.createDataFrame([v[:5] + (v[6],) for v in values], "key string, value string, topic string, partition int, offset long, timestampType int")
    return stamped.withColumn("timestamp", F.lit(f"2026-01-{n + 1:02d}").cast("timestamp_ntz")).select(*MESSAGE_SCHEMA.names)


def test_listings_that_change_groups(spark, scratch):
    batches = [
        messages(spark, 0, ("A", 2019, 100, "Petrol", 1), ("A", 2019, 90, "Petrol", 2), ("A", 2019, 80, "Petrol", 3), ("B", 2020, 70, "Diesel", 4)),
        messages(spark, 1, ("A", 2019, 100, "Diesel", 1), ("A", 2020, 90, "Petrol", 2)),  # both highest prices of a group leave
        messages(spark, 2, ("A", 2019, 80, "Diesel", 3), ("B", 2020, 70, "Diesel", 4)),  # a group loses its last listing
        messages(spark, 3, ("A", 2019, 80, "Petrol", 3), ("C", 2020, 5, "Petrol", 9)),  # and comes back
    ]
    stock = RunningGroups(spark, f"{scratch}/stock", ["fuelType", "year"], reserve=2, compact_every=2)
    ranked = RunningGroups(spark, f"{scratch}/ranked", ["model", "year"], ranked=2)
    for job in (stock, ranked):
        job.table.create_if_absent()
    for n, batch in enumerate(batches):
        for _ in range(2):  # a batch that runs again changes nothing
            stock.apply(batch, n)
            ranked.apply(batch, n)
        assert rows(stock.read()) == rows(recount(stock.table.read(), "fuelType", "year"))
        totals = sorted((-t, m, y) for m, y, _, t, _ in rows(recount(ranked.table.read(), "model", "year")))
        assert [(r.rank, -r.total_price, r.model, r.year) for r in ranked.ranking().orderBy("rank").collect()] == [(i + 1, *t) for i, t in enumerate(totals[:2])]


@pytest.mark.parametrize("reserve", [1, 20])
def test_batches_of_the_topic(spark, small, scratch, reserve):
    stock = RunningGroups(spark, scratch, ["fuelType", "year"], reserve=reserve)
    stock.table.create_if_absent()
    records = read_table(spark, small, "listing_messages")
    for n in range(3):
        stock.apply(records.where(F.dayofyear("timestamp") % 3 == n), n)
        assert rows(stock.read()) == rows(recount(stock.table.read(), "fuelType", "year"))
