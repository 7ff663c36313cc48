"""Streaming jobs over a topic or landing folder that fills in drops, stopped and started between them."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from listingflow.plans.catalog_queries import name_for
from listingflow.plans.stream_jobs import ingest_messages, publish_files, read_published
from listingflow.session import materialize, new_run_dir
from listingflow.sources import catalog
from listingflow.sources.tables import read_table
from listingflow.streaming.ingest import IngestOutputs
from listingflow.streaming.keyed_table import KeyedTable
from listingflow.streaming.live_catalog import LiveCatalogTable
from listingflow.streaming.sources import land_in_drops, landed_line_stream, message_stream

CUT = "2026-02-15 00:00:00"


def resume_ingest_after_stop(spark: SparkSession, data_dir: str, cut: str = CUT) -> DataFrame:
    """The table of an ingestion that stopped at ``cut`` and went on from its checkpoint."""
    root = new_run_dir(spark, "resume_ingest")
    for landing in land_in_drops(read_table(spark, data_dir, "listing_messages"), f"{root}/topic", "timestamp", [cut]):
        table, _ = ingest_messages(spark, message_stream(spark, landing), f"{root}/ingest")
    return table.read()


def resume_publish_after_stop(spark: SparkSession, data_dir: str, cut: str = CUT) -> DataFrame:
    """The messages of a publisher that stopped at ``cut``, went on, and was started once more without new files."""
    root = new_run_dir(spark, "resume_publish")
    for landing in land_in_drops(read_table(spark, data_dir, "listing_lines"), f"{root}/landing", "file_mtime", [cut]):
        publish_files(spark, landed_line_stream(spark, landing), f"{root}/publish")
    out = publish_files(spark, landed_line_stream(spark, landing), f"{root}/publish")
    return read_published(spark, out.messages).select("file_path", "line_no", "value")


def live_catalog_view(spark: SparkSession, data_dir: str, cut: str = CUT, view: str = "carcountview") -> DataFrame:
    """Listings per model from a stored view, read when the stream has reached ``cut`` and at its end.

    The view is created before the first record and sees every finished batch,
    also after the table was compacted, which happens between the two readings.
    """
    root = new_run_dir(spark, "live_catalog")
    table = KeyedTable(spark, IngestOutputs(root).table).create_if_absent()
    live = LiveCatalogTable(table, name_for("listings", root)).create_if_absent()
    catalog.model_count_view(spark, live.name, view)
    readings = []
    for landing in land_in_drops(read_table(spark, data_dir, "listing_messages"), f"{root}/topic", "timestamp", [cut]):
        if readings:  # only between readings: nothing here reads the table after the last one
            table.compact()
            live.refresh()
        ingest_messages(spark, message_stream(spark, landing), root, after_batch=live.refresh)
        readings.append(materialize(spark, spark.table(view), "counted_models"))
    before, after = readings
    return (after.join(before.withColumnRenamed("number", "number_before"), "model", "left")
            .select("model", F.coalesce("number_before", F.lit(0)).cast("bigint").alias("number_before"), "number"))
