"""Queries over records published from landed files (``listing_file_messages``).

Such a record names its line of origin in its headers.  That order decides
which record of a listing is the latest, however late or often the broker
delivers it.
"""

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from listingflow.operators.latest import latest_per_key
from listingflow.plans.stream_jobs import ingest_messages, publish_files, read_published
from listingflow.schema import LINE_ID, LISTING_FIELDS, MESSAGE_ID, NULL_STRING
from listingflow.session import materialize, new_run_dir
from listingflow.sources import decode_messages, parse_lines, read_table
from listingflow.sources.tables import table_path
from listingflow.streaming.daily_intake import DailyIntake
from listingflow.streaming.keyed_table import FILE_MESSAGE_ORDER_SCHEMA
from listingflow.streaming.sources import landed_line_stream, message_stream, run_to_end


def header_text(name: str) -> Column:
    """The last header called ``name`` as text; null when absent or not UTF-8."""
    named = F.filter("headers", lambda h: h["key"] == name)
    return F.try_validate_utf8(F.get(F.reverse(named), F.lit(0))["value"].cast("string"))


def with_file_order(records: DataFrame) -> DataFrame:
    """Adds file_mtime, file_path and line_no from the headers; null when missing or unreadable."""
    return records.select(
        "*", header_text("file_mtime").try_cast("timestamp_ntz").alias("file_mtime"),
        header_text("file_path").alias("file_path"), header_text("line_no").try_cast("long").alias("line_no"))


def file_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_file_order(read_table(spark, data_dir, "listing_file_messages"))


def ingest_file_topic_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the file topic into a keyed table in which the latest file line wins."""
    source = message_stream(spark, table_path(data_dir, "listing_file_messages"), headers=True)
    table, _ = ingest_messages(spark, with_file_order(source), new_run_dir(spark, "ingest_files"),
                               order_schema=FILE_MESSAGE_ORDER_SCHEMA)
    return table.read()


def publish_files_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every usable landed line, keyed by its listing and with its place in the files."""
    lines = landed_line_stream(spark, table_path(data_dir, "listing_lines"))
    out = publish_files(spark, lines, new_run_dir(spark, "publish_files"))
    return read_published(spark, out.messages).select("key", "value", "file_path", "file_mtime", "line_no")


def ingest_lag_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from each landed file's modification to the broker time of its first message."""
    files = read_table(spark, data_dir, "listing_lines").groupBy("file_path").agg(F.max("file_mtime").alias("file_mtime"))
    firsts = (file_messages(spark, data_dir).where(F.col("file_path").isNotNull())
              .groupBy("file_path").agg(F.min("timestamp").alias("first_message")))
    seconds = F.expr("timestampdiff(MICROSECOND, file_mtime, first_message)") / 1e6
    return files.join(firsts, "file_path", "left").select("file_path", "file_mtime", "first_message", seconds.alias("lag_seconds"))


def reconcile_files_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines that were never published, published more than once, or wrongly published."""
    parsed = parse_lines(read_table(spark, data_dir, "listing_lines"), keep_empty=True)
    usable = ~F.col("skipped") & (F.col("reason").isNull() | (F.col("reason") == NULL_STRING))
    lines = parsed.groupBy(*LINE_ID).agg(F.max(F.coalesce(usable, F.lit(False))).alias("usable"))
    records = (file_messages(spark, data_dir).where("file_path is not null and line_no is not null")
               .select(*LINE_ID, *MESSAGE_ID).dropDuplicates(MESSAGE_ID)
               .groupBy(*LINE_ID).agg(F.count("*").alias("records")))
    found = lines.join(records, LINE_ID, "left").withColumn("records", F.coalesce("records", F.lit(0).cast("long")))
    problem = (F.when(F.col("usable") & (F.col("records") == 0), "missing")
               .when(F.col("usable") & (F.col("records") > 1), "repeated")
               .when(~F.col("usable") & (F.col("records") > 0), "unexpected"))
    return found.select(*LINE_ID, "records", problem.alias("problem")).where("problem is not null")


def close_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per landing day and the day on which they were booked; late ones are corrections."""
    source = with_file_order(message_stream(spark, table_path(data_dir, "listing_file_messages"), headers=True))
    intake = DailyIntake(spark, new_run_dir(spark, "daily_intake"))
    run_to_end(intake.start(source))
    return intake.read()


# A car keeps these when its price or tax changes.
CAR_FIELDS = ["model", "year", "transmission", "mileage", "fuelType", "mpg", "engineSize"]


def superseded_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows left behind by a price change, with the car's latest row key and price."""
    order = FILE_MESSAGE_ORDER_SCHEMA.names
    accepted = decode_messages(file_messages(spark, data_dir)).where("reason is null")
    current = materialize(spark, latest_per_key(accepted, "rowkey", order, LISTING_FIELDS), "current_listings")
    last = (current.groupBy(*CAR_FIELDS).agg(F.max(F.struct(*order, "rowkey", "price")).alias("_last"))
            .select(*CAR_FIELDS, F.col("_last.rowkey").alias("latest_rowkey"), F.col("_last.price").alias("latest_price")))
    return (current.join(last, CAR_FIELDS).where("rowkey <> latest_rowkey")
            .select("rowkey", "price", "latest_rowkey", "latest_price"))


# Plain SQL of what some queries above return.
INGEST_LAG_PER_FILE_SQL = """
WITH firsts AS (
  SELECT decode(list_filter(headers, lambda h: h.key = 'file_path')[-1].value) AS file_path,
         min("timestamp") AS first_message
  FROM listing_file_messages GROUP BY 1)
SELECT f.file_path, f.file_mtime, first_message,
       date_diff('microsecond', f.file_mtime, first_message) / 1e6 AS lag_seconds
FROM (SELECT file_path, max(file_mtime) AS file_mtime FROM listing_lines GROUP BY file_path) f
LEFT JOIN firsts USING (file_path)"""
CLOSE_DAILY_INTAKE_SQL = """
WITH records AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp",
         CAST(coalesce(TRY_CAST(decode(list_filter(headers, lambda h: h.key = 'file_mtime')[-1].value) AS TIMESTAMP), "timestamp") AS DATE) AS day
  FROM listing_file_messages)
SELECT day, greatest(day + 1, CAST("timestamp" AS DATE)) AS booked_on, count(*) AS records
FROM records GROUP BY 1, 2"""
