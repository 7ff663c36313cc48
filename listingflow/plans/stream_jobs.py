"""Streaming jobs run to the end of the available input.

Each job runs under a fresh folder in ``spark.checkpoint.dir`` with the
one-second trigger of the original consumer, processes everything the source
holds, stops, and returns what it wrote.  The same functions started without
``run_to_end`` run continuously.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from listingflow.operators import reports as R
from listingflow.schema import LINE_ID, TABLE_SCHEMA
from listingflow.session import new_run_dir
from listingflow.sources.tables import read_table, table_path
from listingflow.streaming import monitors as M
from listingflow.streaming.ingest import (
    IngestOutputs, ingest_batch, ingest_batches, read_rejects, start_ingest,
)
from listingflow.streaming.keyed_table import KeyedTable, LINE_ORDER_SCHEMA
from listingflow.streaming.publish import start_publish
from listingflow.streaming.running_groups import RunningGroups
from listingflow.streaming.sources import landed_line_stream, message_stream, run_to_end

PUBLISHED_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("file_mtime", T.TimestampNTZType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])


def _messages_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return message_stream(spark, table_path(data_dir, "listing_messages"))


def ingest_messages(spark: SparkSession, source: DataFrame, root: str, **kw):
    """Run the ingest query over ``source`` to its end; return (table, outputs)."""
    q, table, out = start_ingest(spark, source, root, **kw)
    run_to_end(q)
    return table, out


def ingest_messages_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the listing topics into the keyed table; return the current table."""
    table, _ = ingest_messages(spark, _messages_source(spark, data_dir), new_run_dir(spark, "ingest"))
    return table.read()


def stream_rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records per topic and reason, each record once, from the ingest's rejects."""
    _, out = ingest_messages(spark, _messages_source(spark, data_dir), new_run_dir(spark, "rejects"))
    return M.distinct_rejects_by(read_rejects(spark, out), "topic", "reason")


def batch_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered records per whole second of broker time, counted as the stream runs."""
    root = new_run_dir(spark, "second_counts")
    run_to_end(M.start_second_counts(_messages_source(spark, data_dir), root))
    return M.read_second_counts(spark, root)


def messages_per_minute_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries and distinct records per topic and one-minute window."""
    root = new_run_dir(spark, "minute_counts")
    run_to_end(M.start_minute_counts(_messages_source(spark, data_dir), root))
    return M.read_minute_counts(spark, root)


def stream_count_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current row keys per model, kept up to date as messages stream in."""
    root = new_run_dir(spark, "model_counts")
    run_to_end(M.start_model_counts(_messages_source(spark, data_dir), root))
    return M.read_model_counts(spark, root)


def stream_premium_count_by_model(spark: SparkSession, data_dir: str,
                                  threshold: float = 50000.0) -> DataFrame:
    """Current row keys priced above ``threshold`` per model, kept up to date."""
    root = new_run_dir(spark, "premium_counts")
    run_to_end(M.start_model_counts(_messages_source(spark, data_dir), root, price_above=threshold))
    return M.read_model_counts(spark, root)


def stream_stock_by_fuel_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number, total and highest price of the current listings per fuel type and year, updated with every micro-batch."""
    stock = RunningGroups(spark, new_run_dir(spark, "stock"), ["fuelType", "year"])
    run_to_end(stock.start(_messages_source(spark, data_dir)))
    return stock.read()


def stream_top_model_years(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` groups of model and year with the highest total asking price, ranked again after every micro-batch."""
    totals = RunningGroups(spark, new_run_dir(spark, "model_years"), ["model", "year"], ranked=n)
    run_to_end(totals.start(_messages_source(spark, data_dir)))
    return totals.ranking()


def rebuild_table_from_topic(spark: SparkSession, data_dir: str, name: str = "listings_from_topic") -> DataFrame:
    """Drop the keyed table ``name`` and its checkpoint, recreate it empty, replay from the start.

    The catalog names the folder in use.  A rebuild takes that name away,
    starts an empty table with a new checkpoint in a new folder, replays the
    topics from the earliest offsets, and registers the result.  Nothing of
    the old folder is read again; it stays on disk until its owner removes it.
    """
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} holds its own data, so dropping it would delete files of another job")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    root = new_run_dir(spark, "rebuild")
    table, _ = ingest_messages(spark, _messages_source(spark, data_dir), root)
    spark.catalog.createTable(name, table.compact(), "parquet", TABLE_SCHEMA, recursiveFileLookup="true")
    return spark.table(name)


def quarantine_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct record that cannot become a listing, with its body and reason.

    The ingest stream writes them to its rejects output and goes on.
    """
    _, out = ingest_messages(spark, _messages_source(spark, data_dir), new_run_dir(spark, "quarantine"))
    return read_rejects(spark, out).select("topic", "partition", "offset", "timestamp", "value", "reason")


def replay_ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the messages as one micro-batch per calendar day, every batch twice.

    Batch ids number the days in order.  The whole backlog is written as its
    day batches with dynamic partition overwrite, then written again with the
    same ids, as a retry after a failure would: a repeated batch id replaces
    its batch, so the table equals a single run.
    """
    root = new_run_dir(spark, "replay")
    out = IngestOutputs(root)
    table = KeyedTable(spark, out.table).create_if_absent()
    msgs = read_table(spark, data_dir, "listing_messages")
    day = F.to_date("timestamp")
    first_day = msgs.agg(F.min(day).alias("d")).first()["d"]
    batches = msgs.withColumn("day_batch", F.datediff(day, F.lit(first_day)))
    ingest_batches(batches, "day_batch", table, out, attempts=2)
    return table.read()


def upsert_messages_into_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a backlog of messages into the existing table and write the merged table."""
    root = new_run_dir(spark, "upsert")
    out = IngestOutputs(root)
    table = KeyedTable(spark, out.table).adopt_snapshot(table_path(data_dir, "car_listings"))
    table.create_if_absent()
    ingest_batch(read_table(spark, data_dir, "listing_messages"), table.next_batch_id(), table, out)
    table.compact()
    return table.read()


def compact_table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages into a table whose snapshot is ``car_listings``, then compact it."""
    root = new_run_dir(spark, "compact")
    KeyedTable(spark, f"{root}/table").adopt_snapshot(table_path(data_dir, "car_listings"))
    table, _ = ingest_messages(spark, _messages_source(spark, data_dir), root)
    table.compact()
    return table.read()


def publish_files(spark: SparkSession, lines: DataFrame, root: str):
    """Run the publisher over the landed-line stream to its end."""
    q1, q2, out = start_publish(spark, lines, root, trigger="1 second")
    run_to_end(q1)
    run_to_end(q2)
    return out


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(folder)


def publish_csv_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every usable landed line as a JSON message; return the messages."""
    lines = landed_line_stream(spark, table_path(data_dir, "listing_lines"))
    out = publish_files(spark, lines, new_run_dir(spark, "publish"))
    return read_published(spark, out.messages).select("file_path", "line_no", "value")


def files_to_table_at(spark: SparkSession, lines: DataFrame, root: str) -> KeyedTable:
    """Landed lines -> messages -> keyed table, with rejects, under ``root``."""
    pub = publish_files(spark, lines, f"{root}/publish")
    msgs = spark.readStream.schema(PUBLISHED_SCHEMA).parquet(pub.messages)
    table, _ = ingest_messages(spark, msgs, f"{root}/ingest",
                               order_schema=LINE_ORDER_SCHEMA, record_id=LINE_ID)
    return table


def files_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: landed CSV lines through JSON messages into the keyed table."""
    lines = landed_line_stream(spark, table_path(data_dir, "listing_lines"))
    return files_to_table_at(spark, lines, new_run_dir(spark, "files_to_table")).read()


def files_to_premium_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship end to end: premium listings per model from landed CSV files."""
    return R.premium_count_by_model(files_to_table(spark, data_dir))


# Plain SQL of what the stream monitors return once the stream has caught up.
BATCH_ROW_COUNTS_SQL = """
SELECT date_trunc('second', "timestamp") AS batch_start, count(*) AS records
FROM listing_messages GROUP BY 1"""
MESSAGES_PER_MINUTE_BY_TOPIC_SQL = """
SELECT topic, date_trunc('minute', "timestamp") AS window_start, count(*) AS deliveries,
       count(DISTINCT ("partition", "offset")) AS records
FROM listing_messages GROUP BY 1, 2"""
