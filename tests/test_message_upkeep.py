"""Lost updates, format changes, expiry of old records and daily intake."""

import json

import duckdb
from pyspark.sql import functions as F
from listingflow.plans.file_topic_queries import CLOSE_DAILY_INTAKE_SQL, file_messages
from listingflow.sources.messages import unexpected_fields
from listingflow.streaming.daily_intake import DailyIntake
from helpers import duck_rows, rows


def test_unexpected_fields(spark):
    # made-up message bodies
    bodies = ['{"model":"A","price":"12","colour":"red"}', '{model:"A",year:2019,"tax":null,"Model":null}', '{"x":1,"x":"2","x":[1]}',
              '{"mpg":true,"milleage":5,"extra":{"a":1}}', '{"price":1} trailing', '[{"z":1}]', "null", "", None, '{"year":"2019","fuelType":"Petrol"}', "{}"]
    df = spark.createDataFrame([(b,) for b in bodies], "value string").withColumn("timestamp", F.lit("2026-01-01").cast("timestamp_ntz"))
    assert rows(unexpected_fields(df).select("field", "type")) == sorted([
        ("price", "string"), ("colour", "string"), ("year", "number"), ("Model", "null"), ("x", "array"), ("mpg", "boolean"), ("extra", "object")])


def intake_by_sql(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW listing_file_messages AS SELECT * FROM read_parquet('{folder}/listing_file_messages.parquet')")
    return duck_rows(con, CLOSE_DAILY_INTAKE_SQL)


def test_daily_intake_in_any_order(spark, small, scratch):
    records = file_messages(spark, small).dropDuplicates(["topic", "partition", "offset"])
    intake, closed = DailyIntake(spark, scratch), {}
    for n in range(4):  # not in the order of time
        intake.apply(records.where(F.dayofyear("timestamp") % 4 == n), n)
        figures = {(r.day, r.booked_on): r.records for r in spark.read.parquet(f"{scratch}/closed").collect()}
        assert closed.items() <= figures.items()  # what is closed never changes
        closed = figures
    intake.apply(records.where(F.dayofyear("timestamp") % 4 == 3), 3)
    assert rows(intake.read()) == intake_by_sql(small) and closed


def test_daily_intake_sums_in_parallel(spark, scratch):
    # made-up records, one every hour
    hours = spark.range(0, 500, 1, 3).select(F.timestamp_seconds(F.col("id") * 3600).cast("timestamp_ntz").alias("timestamp"))
    sc = spark.sparkContext
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    sc.setJobGroup(scratch, "daily intake")
    try:
        DailyIntake(spark, scratch).apply(hours.withColumn("file_mtime", F.col("timestamp")), 0)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        sc.setLocalProperty("spark.jobGroup.id", None)
    status = sc.statusTracker()
    stages = {s for job in status.getJobIdsForGroup(scratch) for s in status.getJobInfo(job).stageIds}
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert parts in {status.getStageInfo(s).numTasks for s in stages}
