"""Streaming sources: the listing topics and the landing folder.

With a broker, messages come from Kafka (``kafka_options``); without one,
from a folder of Parquet files holding the same record columns, as a topic
dump or archive would.  Landed CSV files arrive as line records (file path,
modification time, line number and text), one file of records per drop.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, functions as F

from listingflow.session import is_file

from listingflow.schema import FILE_MESSAGE_SCHEMA, LINE_SCHEMA, MESSAGE_SCHEMA

# Most records (from a broker) or files that one micro-batch takes by default.
RECORDS_PER_BATCH = 20_000_000
FILES_PER_BATCH = 1000


def message_stream(spark: SparkSession, path: str = None, kafka_options: dict = None,
                   topics: str = "car-listings,car-listings-replay",
                   max_files_per_trigger: int = FILES_PER_BATCH, headers: bool = False) -> DataFrame:
    """A stream of consumed records: key, value, topic, partition, offset, timestamp.

    From Kafka it subscribes to the comma-separated ``topics`` from the
    earliest offsets and decodes key and value as UTF-8 text.  A micro-batch
    takes a limited number of records; the rest waits for the next one.
    With ``headers`` the records keep their headers.
    """
    if kafka_options is not None:
        raw = (spark.readStream.format("kafka").option("maxOffsetsPerTrigger", str(RECORDS_PER_BATCH))
               .options(**kafka_options).option("includeHeaders", str(headers).lower())
               .option("subscribe", topics).option("startingOffsets", "earliest").load())
        return raw.select(
            *(["headers"] if headers else []),
            F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
            "topic", "partition", "offset",
            F.col("timestamp").cast("timestamp_ntz").alias("timestamp"), "timestampType")
    return _file_stream(spark, FILE_MESSAGE_SCHEMA if headers else MESSAGE_SCHEMA, path, max_files_per_trigger)


def landed_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """A stream of landed CSV line records, files taken in modification order."""
    return _file_stream(spark, LINE_SCHEMA, path, max_files_per_trigger)


def _file_stream(spark: SparkSession, schema, path: str, max_files_per_trigger=None) -> DataFrame:
    """A Parquet file stream over a folder, or over a single file.

    A file stream watches a folder.  A table stored as one file is watched
    through its folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        folder, _, name = path.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def land_in_drops(records: DataFrame, folder: str, column: str, cuts: list) -> Iterator[str]:
    """Writes ``records`` to ``folder`` in drops, as they would land over time; yields after each.

    Each value in ``cuts`` ends a drop: it holds the records whose ``column`` is
    smaller.  The last drop holds the rest.
    """
    bounds = [None, *[F.lit(cut).cast(records.schema[column].dataType) for cut in cuts], None]
    for low, high in zip(bounds, bounds[1:]):
        inside = F.lit(True) if low is None else F.col(column) >= low
        records.where(inside if high is None else inside & (F.col(column) < high)).write.mode("append").parquet(folder)
        yield folder


def run_to_end(query) -> None:
    """Process everything the source holds now, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def csv_folder_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """A stream of raw lines from CSV files landing in ``folder``.

    Files may sit in dated sub-folders.  Each row is one line (the text
    reader splits at ``\\n``, ``\\r\\n`` or ``\\r``) with the file's path, modification time and the start of the
    file block it was read from.  ``number_lines`` turns this into landed
    line records inside each micro-batch.
    """
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.load(folder)
    return raw.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("file_mtime"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"))


def number_lines(raw: DataFrame) -> DataFrame:
    """Line records (file_path, file_mtime, line_no, line) from raw text lines.

    A batch DataFrame (for instance inside ``foreachBatch``).  Lines of one
    file block are read in order by one task, so their position in the block
    comes from a generated id; a block's first line number is the count of
    lines in the file's earlier blocks.  Every window here covers one block or
    one file's list of blocks, so no file is gathered into a single task.
    """
    from pyspark.sql import Window
    ided = raw.withColumn("_id", F.monotonically_increasing_id())
    in_block = Window.partitionBy("file_path", "block_start").orderBy("_id")
    ided = ided.withColumn("_pos", F.row_number().over(in_block))
    blocks = ided.groupBy("file_path", "block_start").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_path").orderBy("block_start") \
        .rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    out = ided.join(blocks.select("file_path", "block_start", "_offset"), ["file_path", "block_start"])
    return out.select("file_path", "file_mtime",
                      (F.col("_offset") + F.col("_pos")).cast("int").alias("line_no"), "line")
