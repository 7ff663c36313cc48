"""Catalog views over a table that a stream is writing; stream metrics; redelivered rejects."""

import os
import time

from pyspark.sql import functions as F

from listingflow.plans import staged_streams, stream_jobs
from listingflow.sources import decode_messages, read_table
from listingflow.streaming.ingest import IngestOutputs, ingest_batch, read_batch_counts
from listingflow.streaming.keyed_table import KeyedTable
from listingflow.streaming.live_catalog import LiveCatalogTable
from listingflow.streaming.progress import StoredProgress, read_progress
from listingflow.streaming.sources import land_in_drops, message_stream
from helpers import rows


def test_catalog_table_follows_batches_and_compaction(spark, small, scratch):
    records = read_table(spark, small, "listing_messages")
    out = IngestOutputs(scratch)
    table = KeyedTable(spark, out.table).create_if_absent()
    live = LiveCatalogTable(table, "live_" + scratch[-12:]).create_if_absent()
    assert spark.table(live.name).count() == 0
    for n in range(4):
        ingest_batch(records.where(F.dayofyear("timestamp") % 4 == n), n, table, out)
        if n % 2:
            table.compact()
        live.refresh()
        assert rows(spark.table(live.name)) == rows(table.read())
    shown = [r[0] for r in spark.sql(f"SHOW PARTITIONS {live.name}_writes").collect()]
    assert shown and all("snapshot" in part for part in shown)
    LiveCatalogTable(table, live.name).create_if_absent()  # again, as a new session would
    assert rows(spark.table(live.name)) == rows(table.read())


def test_resumed_jobs_equal_single_runs(spark, small):
    assert rows(staged_streams.resume_ingest_after_stop(spark, small)) == rows(stream_jobs.ingest_messages_to_table(spark, small))
    assert rows(staged_streams.resume_publish_after_stop(spark, small)) == rows(stream_jobs.publish_csv_stream(spark, small))


def test_a_single_file_streams_by_uri(spark, small):
    assert rows(stream_jobs.batch_row_counts(spark, "file://" + os.path.abspath(small))) == rows(stream_jobs.batch_row_counts(spark, small))


def test_rejected_records_are_stored_once(spark, small, scratch):
    records = read_table(spark, small, "listing_messages")
    out = IngestOutputs(scratch)
    table = KeyedTable(spark, out.table).create_if_absent()
    for n in range(2):  # the second batch delivers everything again
        ingest_batch(records, n, table, out)
    expected = decode_messages(records).where("reason is not null").select("topic", "partition", "offset").distinct().count()
    assert spark.read.parquet(out.rejects).count() == expected > 0


def test_progress_holds_the_counts_of_all_batches(spark, small, scratch):
    listener = StoredProgress(spark, f"{scratch}/progress")
    spark.streams.addListener(listener)
    try:
        for landing in land_in_drops(read_table(spark, small, "listing_messages"), f"{scratch}/topic", "timestamp", ["2026-02-01", "2026-03-01"]):
            stream_jobs.ingest_messages(spark, message_stream(spark, landing), f"{scratch}/ingest")
        expected = rows(read_batch_counts(spark, IngestOutputs(f"{scratch}/ingest")))
        for _ in range(50):  # events arrive a little later
            time.sleep(0.2)
            if os.path.isdir(f"{scratch}/progress") and read_progress(spark, f"{scratch}/progress").count() >= len(expected):
                break
    finally:
        spark.streams.removeListener(listener)
    assert [r for r in rows(read_progress(spark, f"{scratch}/progress").select("batch_id", "records")) if r[1]] == expected
    assert len(expected) == 3
