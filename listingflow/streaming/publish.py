"""Publish: every landed CSV line that can be a listing, as one JSON message.

Two streaming queries read the landing folder, each with its own checkpoint:
one writes the messages, the other the rejected lines with their reason.  A
line is published unless a non-empty number is not a decimal number (header
lines fail so) or the model is missing; lines missing another text field
are published and left to the consumer to reject.  Messages carry the line's
file path, line number and file time, which order the writes downstream; over
a broker these are headers, and the key is the listing's row key.

The folder sinks are exactly-once (Spark's sink log), and the file source
remembers the files it has read, so a restarted publisher reads only files
that landed since.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from listingflow.functions import composite_row_key
from listingflow.operators.messages import listing_json
from listingflow.schema import BAD_NUMBER, NULL_MODEL, NULL_STRING
from listingflow.sources.lines import parse_lines
from listingflow.streaming.sources import FILES_PER_BATCH, csv_folder_stream, number_lines


def published_lines(lines: DataFrame) -> DataFrame:
    """file_path, line_no, file_mtime, key (the row key) and value for every publishable line."""
    parsed = parse_lines(lines)
    ok = F.col("reason").isNull() | (F.col("reason") == F.lit(NULL_STRING))
    price = F.coalesce("price", F.lit(0).cast("float"))
    mileage = F.coalesce("mileage", F.lit(0).cast("double"))
    return parsed.where(ok).select("file_path", "line_no", "file_mtime",
                                   composite_row_key("model", price, mileage).alias("key"),
                                   listing_json().alias("value"))


def broker_records(messages: DataFrame) -> DataFrame:
    """Published messages as a broker takes them: key, value and the file order as headers."""
    moment = F.translate(F.col("file_mtime").cast("string"), " ", "T")
    moment = F.rpad(F.when(F.contains(moment, F.lit(".")), moment).otherwise(F.concat(moment, F.lit("."))), 26, "0")
    texts = {"file_path": F.col("file_path"), "file_mtime": moment, "line_no": F.col("line_no").cast("string")}
    headers = [F.struct(F.lit(name).alias("key"), text.cast("binary").alias("value")) for name, text in texts.items()]
    return messages.select("key", "value", F.array(*headers).alias("headers"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines the publisher drops: file_path, line_no, line and reason."""
    parsed = parse_lines(lines)
    return (parsed.where(F.col("reason").isin(BAD_NUMBER, NULL_MODEL))
            .select("file_path", "line_no", "line", "reason"))


def start_publish_csv_folder(spark: SparkSession, folder: str, root: str,
                             trigger: str = None, max_files_per_trigger: int = FILES_PER_BATCH,
                             kafka_options: dict = None, topic: str = "car-listings"):
    """Start the publisher over CSV files landing in ``folder``.

    Messages go to Kafka ``topic`` when ``kafka_options`` are given, else to a
    folder.

    The folder is read as a text file stream; every micro-batch numbers its
    lines (``number_lines``) and appends messages and rejected lines to the
    folders under ``root``, each write keyed by the batch id so that a
    retried batch replaces its own output.
    """
    out = PublishOutputs(root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch).persist()
        try:
            messages = published_lines(lines)
            if kafka_options is not None:
                broker_records(messages).write.format("kafka").options(**kafka_options).option("topic", topic).save()
            else:
                messages.write.mode("overwrite").parquet(f"{out.messages}/batch_id={int(batch_id)}")
            rejected_lines(lines).write.mode("overwrite").parquet(
                f"{out.rejects}/batch_id={int(batch_id)}")
        finally:
            lines.unpersist()

    w = (csv_folder_stream(spark, folder, max_files_per_trigger).writeStream.foreachBatch(apply)
         .option("checkpointLocation", out.checkpoint))
    if trigger == "available_now":
        w = w.trigger(availableNow=True)
    elif trigger:
        w = w.trigger(processingTime=trigger)
    return w.start(), out


class PublishOutputs:
    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.messages = f"{self.root}/messages"
        self.rejects = f"{self.root}/line_rejects"
        self.checkpoint = f"{self.root}/checkpoint_messages"
        self.rejects_checkpoint = f"{self.root}/checkpoint_rejects"


def start_publish(spark: SparkSession, lines: DataFrame, root: str,
                  kafka_options: dict = None, topic: str = "car-listings",
                  trigger: str = None):
    """Start the publisher over the landed-line stream ``lines``.

    Writes messages to Kafka ``topic`` when ``kafka_options`` are given, else
    to the ``messages`` folder under ``root``; rejected lines always go to a
    folder.  Returns (messages query, rejects query, outputs).
    """
    out = PublishOutputs(root)

    def with_trigger(w):
        if trigger == "available_now":
            return w.trigger(availableNow=True)
        if trigger:
            return w.trigger(processingTime=trigger)
        return w

    msgs = published_lines(lines)
    if kafka_options is not None:
        w = (broker_records(msgs).writeStream.format("kafka").options(**kafka_options).option("topic", topic))
    else:
        w = msgs.writeStream.format("parquet").option("path", out.messages)
    q1 = with_trigger(w.option("checkpointLocation", out.checkpoint)).start()
    r = (rejected_lines(lines).writeStream.format("parquet").option("path", out.rejects)
         .option("checkpointLocation", out.rejects_checkpoint))
    q2 = with_trigger(r).start()
    return q1, q2, out
