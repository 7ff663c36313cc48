"""The keyed table: idempotent batches, any batching equals one batch,
compaction, create-if-absent."""

import os

from pyspark.sql import functions as F
from listingflow.schema import TABLE_SCHEMA
from listingflow.session import matching_paths
from listingflow.sources import decode_messages, read_table
from listingflow.sources.tables import table_path
from listingflow.streaming.ingest import IngestOutputs, ingest_batch, ingest_batches, read_batch_counts, read_rejects
from listingflow.streaming.keyed_table import KeyedTable
from helpers import rows


def test_attempts_keep_null_texts_and_repeated_records_apart(spark, scratch):
    # records made up for this test: writes of one listing, one of them sent twice, and texts that are no listing
    car = '{"model": "A", "year": "2019", "price": 5, "transmission": "Manual", "mileage": 7, "fuelType": "%s"}'
    made = [(0, car % "Petrol", 1), (0, car % "Petrol", 1), (0, car % "Diesel", 2), (0, None, 3), (0, None, 3), (1, "", 4), (2, car % "Hybrid", 0)]
    batches = spark.createDataFrame(made, "b int, value string, offset long").selectExpr(
        "b", "string(null) as key", "value", "'t' as topic", "0 as partition", "offset", "timestamp_ntz'2026-01-01 00:00:00' as timestamp")
    out = IngestOutputs(scratch)
    table = KeyedTable(spark, out.table).create_if_absent()
    ingest_batches(batches, "b", table, out, attempts=2)
    assert [row[6] for row in rows(table.read())] == ["Diesel"]
    assert rows(read_batch_counts(spark, out)) == [(0, 5), (1, 1), (2, 1)]
    assert rows(spark.read.parquet(out.rejects).select("batch_id", "offset", "value", "reason")) == [(0, 3, None, "bad_json"), (1, 4, "", "bad_json")]


def test_compaction_keeps_reads_equal(spark, small, scratch):
    msgs = read_table(spark, small, "listing_messages")
    out = IngestOutputs(scratch)
    table = KeyedTable(spark, out.table).adopt_snapshot(os.path.join(small, "car_listings.parquet"))
    ingest_batch(msgs.where(F.col("timestamp") < F.lit("2026-02-01").cast("timestamp_ntz")), 0, table, out)
    before = rows(table.read())
    path = table.compact()
    assert table.current_snapshot()[0] == path
    assert rows(spark.read.schema(TABLE_SCHEMA).option("recursiveFileLookup", "true").parquet(path)) == before == rows(table.read())
    ingest_batch(msgs.where(F.col("timestamp") >= F.lit("2026-02-01").cast("timestamp_ntz")), 1, table, out)
    after = table.read()
    # existing snapshot rows without messages keep their row; message keys take the latest record
    snap_only = read_table(spark, small, "car_listings").join(
        decode_messages(msgs).select("rowkey").distinct(), "rowkey", "left_anti")
    assert rows(after.join(snap_only.select("rowkey"), "rowkey", "left_semi")) == rows(snap_only)


def test_create_if_absent_keeps_rows(spark, small, scratch):
    table = KeyedTable(spark, scratch).create_if_absent()
    assert table.read().count() == 0
    out = IngestOutputs(scratch + "-x")
    t2 = KeyedTable(spark, out.table).create_if_absent()
    ingest_batch(read_table(spark, small, "listing_messages"), 0, t2, out)
    n = t2.read().count()
    KeyedTable(spark, out.table).create_if_absent()
    assert KeyedTable(spark, out.table).read().count() == n > 0


def test_catalog_table_and_view(spark, small):
    from listingflow.sources import catalog as C
    from listingflow.plans.catalog_queries import name_for
    import uuid
    location = os.path.join(spark.conf.get("spark.checkpoint.dir"), "catalog-" + uuid.uuid4().hex[:8])
    name = name_for("t", location)
    assert C.create_table_if_absent(spark, name, location).count() == 0
    spark.read.parquet(os.path.join(small, "car_listings.parquet")).write.insertInto(name)
    view = C.model_count_view(spark, name, "carcountview_test")
    n1 = sum(r.number for r in view.collect())
    C.create_table_if_absent(spark, name, location)
    spark.read.parquet(os.path.join(small, "car_listings.parquet")).limit(7).write.insertInto(name)
    n2 = sum(r.number for r in spark.table("carcountview_test").collect())
    assert (n1, n2) == (300, 307)


def test_replay_without_accepted_rows_empties_the_batch(spark, small, scratch):
    msgs = read_table(spark, small, "listing_messages").withColumn("b", F.lit(3))
    out = IngestOutputs(scratch)
    table = KeyedTable(spark, out.table).create_if_absent()
    ingest_batches(msgs, "b", table, out)
    assert table.read().count() > 0
    ingest_batches(msgs.limit(5).withColumn("value", F.lit("no object")), "b", table, out)
    assert table.read().count() == 0
    assert read_rejects(spark, out).count() == 5
    ingest_batches(msgs.where("value like '{%}'").limit(5), "b", table, out)
    assert read_rejects(spark, out).where("reason = 'bad_json'").count() == 0


def test_a_few_keys_are_read_from_their_buckets(spark, small, scratch):
    msgs = read_table(spark, small, "listing_messages")
    out = IngestOutputs(scratch)
    table = KeyedTable(spark, out.table, buckets=50).create_if_absent()
    ingest_batch(msgs.where("offset % 2 = 0"), 0, table, out)
    table.compact()
    ingest_batch(msgs.where("offset % 2 = 1"), 1, table, out)
    every = rows(table.read())
    keys = [row[0] for row in every[::max(1, len(every) // 5)]]
    found = table.read_keys(keys + ["no such key"])
    assert rows(found) == [row for row in every if row[0] in keys]
    assert len([f for f in found.inputFiles() if "bucket=" in f]) <= len(keys) + 1


def test_signed_changes_add_up_to_the_table(spark, small, scratch):
    msgs = read_table(spark, small, "listing_messages")
    out = IngestOutputs(scratch)
    table = KeyedTable(spark, out.table).create_if_absent()
    total = {}
    for n in (2, 0, 1):  # not in the order of time
        batch_id = table.next_batch_id()
        ingest_batch(msgs.where(F.dayofyear("timestamp") % 3 == n), batch_id, table, out)
        for row in rows(table.changes(batch_id)):
            total[row[1:]] = total.get(row[1:], 0) + row[0]
        assert sorted(k for k, v in total.items() if v) == rows(table.read())
        assert set(total.values()) <= {0, 1}
        if n == 0:
            table.compact()


def test_each_bucket_is_written_by_its_own_task(spark, small, scratch):
    snapshot = KeyedTable(spark, scratch).adopt_snapshot(table_path(small, "car_listings")).compact()
    tasks = [path.rpartition("/")[2].split("-")[1] for path in matching_paths(spark, f"{snapshot}/bucket=*/part-*")]
    assert len(tasks) == len(set(tasks)) == 16
