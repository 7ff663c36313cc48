"""Stream monitors over several micro-batches: partial counts fold to the
whole-table answer, per-model key counts equal the keyed table's."""

import os

import duckdb
from pyspark.sql import functions as F

from listingflow.plans.stream_jobs import BATCH_ROW_COUNTS_SQL, MESSAGES_PER_MINUTE_BY_TOPIC_SQL
from listingflow.sources import read_table
from listingflow.streaming import monitors as M
from listingflow.streaming.sources import message_stream, run_to_end
from helpers import duck_rows, rows


def landed_in_three_drops(spark, small, scratch):
    msgs = read_table(spark, small, "listing_messages")
    landing = f"{scratch}/topic"
    # three drops cut by offset, so copies of a record may land in different batches
    for i in range(3):
        msgs.where(F.col("offset") % 3 == i).coalesce(1).write.mode("append").parquet(landing)
    return landing


def test_partials_fold_across_batches(spark, small, scratch):
    landing = landed_in_three_drops(spark, small, scratch)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW listing_messages AS SELECT * FROM read_parquet('{small}/listing_messages.parquet')")
    run_to_end(M.start_minute_counts(message_stream(spark, landing, max_files_per_trigger=1), f"{scratch}/m"))
    assert spark.read.parquet(f"{scratch}/m/partials").select("batch_id").distinct().count() == 3
    assert rows(M.read_minute_counts(spark, f"{scratch}/m")) == duck_rows(con, MESSAGES_PER_MINUTE_BY_TOPIC_SQL)
    run_to_end(M.start_second_counts(message_stream(spark, landing, max_files_per_trigger=1), f"{scratch}/s"))
    assert rows(M.read_second_counts(spark, f"{scratch}/s")) == duck_rows(con, BATCH_ROW_COUNTS_SQL)


def test_model_counts_across_batches(spark, small, scratch):
    from listingflow.plans.stream_jobs import ingest_messages_to_table
    landing = landed_in_three_drops(spark, small, scratch)
    run_to_end(M.start_model_counts(message_stream(spark, landing, max_files_per_trigger=1), f"{scratch}/c"))
    table = ingest_messages_to_table(spark, small)
    assert rows(M.read_model_counts(spark, f"{scratch}/c")) == rows(table.groupBy("model").count())
    run_to_end(M.start_model_counts(message_stream(spark, landing, max_files_per_trigger=1), f"{scratch}/p",
                                    price_above=50000.0))
    assert rows(M.read_model_counts(spark, f"{scratch}/p")) == \
        rows(table.where("price > 50000").groupBy("model").count())
