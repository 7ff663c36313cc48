"""Per-key history: change log (with hot keys split), versions, collisions, sketches."""

import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F
from listingflow.operators import ranges
from listingflow.operators.ranges import in_ranges, with_previous
from listingflow.operators.reports import rank_groups
from listingflow.operators.sketches import  quantiles_by
from helpers import rows


def brute_change_log(pdf, fields):
    out = []
    pdf = pdf.sort_values(["rowkey", "timestamp", "topic", "partition", "offset"])
    for _, g in pdf.groupby("rowkey", sort=False):
        prev = None
        for r in g.itertuples(index=False):
            if prev is not None:
                for f in fields:
                    a, b = getattr(prev, f), getattr(r, f)
                    if not (a == b or (a is None and b is None)):
                        out.append((r.rowkey, r.topic, r.partition, r.offset, r.timestamp, f, a, b))
            prev = r
    return out


@pytest.fixture()
def small_ranges(spark):
    """Keeps Spark from merging ranges that are small, as all are in a test."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_hot_keys_span_ranges(spark, small_ranges):
    # made-up records: one key with 600 records of a single moment, others with one or two each
    t0 = datetime.datetime(2026, 1, 1)
    data = [("hot", t0, i, f"v{i // 7}") for i in range(600)]
    data += [(f"k{i}", t0, n, f"v{n}") for i in range(20) for n in range(1 + i % 2)]
    df = spark.createDataFrame(data, "rowkey string, timestamp timestamp_ntz, offset long, v string").repartition(5)
    held = in_ranges(df, "rowkey", "timestamp", "offset").groupBy("_range").agg(
        F.count("*").alias("n"), F.count_if(F.col("rowkey") == "hot").alias("hot")).collect()
    assert max(r.n for r in held) < 300 and sum(r.hot > 0 for r in held) > 2
    got = {(r.rowkey, r.offset): r._previous and r._previous.v
           for r in with_previous(df, "rowkey", ["timestamp", "offset"], ["v"]).collect()}
    assert got == {(k, n): f"v{(n - 1) // 7 if k == 'hot' else n - 1}" if n else None for k, _, n, _ in data}


def test_positions_over_all_ranges(spark, small_ranges):
    df = spark.createDataFrame([(i % 50 or None, f"k{i:03}") for i in range(300)], "value long, name string").repartition(4)
    got = rank_groups(df, "value", "name").orderBy("rank").collect()
    want = sorted(((i % 50 or None, f"k{i:03}") for i in range(300)), key=lambda r: (-(r[0] or -1), r[1]))
    assert [(r.value, r.name, r["rank"]) for r in got] == [(*r, n) for n, r in enumerate(want, 1)]
    assert rank_groups(df.limit(0), "value", "name").count() == 0


def test_quantiles_within_rank_error(spark, medium):
    import math
    cars = spark.read.parquet(f"{medium}/car_listings.parquet")
    q = {r.model: (r.p50, r.p90) for r in quantiles_by(cars, "model", "price", [0.5, 0.9], ["p50", "p90"], "float").collect()}
    pdf = cars.select("model", "price").where(F.col("price").isNotNull()).toPandas()
    for model, g in pdf.groupby("model"):
        prices = sorted(g.price.tolist())
        n = len(prices)
        for p, got in zip([0.5, 0.9], q[model]):
            pos = math.ceil(p * n)
            lo = sum(1 for x in prices if x < got) + 1
            hi = sum(1 for x in prices if x <= got)
            tol = max(1, 0.01 * n)
            assert got in prices and (lo - tol <= pos <= hi + tol)


def test_more_rows_give_more_ranges(spark, monkeypatch):
    monkeypatch.setattr(ranges, "ROWS_PER_RANGE", 100)
    placed = in_ranges(spark.range(3000), "id")
    sizes = [r["count"] for r in placed.groupBy("_range").count().collect()]
    assert sum(sizes) == 3000 and len(sizes) >= 25 and max(sizes) < 300
    in_tasks = placed.groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct("_range").alias("n")).collect()
    assert {r["n"] for r in in_tasks} == {1}
