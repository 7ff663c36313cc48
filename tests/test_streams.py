"""Streaming jobs: restart, resume, empty input, end to end."""

import os
from listingflow.plans.stream_jobs import ingest_messages
from listingflow.sources import decode_messages, read_table
from listingflow.streaming.ingest import decode_for_outputs
from listingflow.streaming.sources import message_stream
from helpers import rows


def test_empty_stream(spark, scratch):
    from listingflow.schema import MESSAGE_SCHEMA
    landing = f"{scratch}/empty"
    spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(landing)
    table, _ = ingest_messages(spark, message_stream(spark, landing), f"{scratch}/ingest")
    assert table.read().count() == 0


def test_only_rejected_records_keep_their_text(spark, small):
    messages = read_table(spark, small, "listing_messages")
    held = decode_for_outputs(messages, ["value", "topic", "partition", "offset"])
    assert held.where("reason is null and value is not null").count() == 0
    refused = decode_messages(messages, keep=["value", "topic", "partition", "offset"]).where("reason is not null")
    assert rows(held.where("reason is not null")) == rows(refused)
