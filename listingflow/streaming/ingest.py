"""Ingest: consume listing messages into the keyed table, with rejects.

One streaming query, one ``foreachBatch`` step per micro-batch:

1. count the records of the batch, before anything else (``batch_counts``);
2. decode and validate every record (``decode_messages``);
3. write the rejected records with their reason to ``rejects/batch_id=N``;
4. write the accepted ones, reduced to the latest row per key, to the keyed
   table's batch N.

Every write replaces its own batch folder, so a batch retried after a failure
(same batch id) leaves the outputs as they were, and the checkpoint makes a
restarted query resume after the last committed batch.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from listingflow.schema import LISTING_FIELDS, MESSAGE_ID
from listingflow.session import matching_paths
from listingflow.sources.messages import decode_messages
from listingflow.streaming.keyed_table import KeyedTable, MESSAGE_ORDER_SCHEMA

ONE_SECOND = "1 second"


class IngestOutputs:
    """Folders an ingest job writes, under one root with its table."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.table = f"{self.root}/table"
        self.rejects = f"{self.root}/rejects"
        self.batch_counts = f"{self.root}/batch_counts"
        self.checkpoint = f"{self.root}/checkpoint"


def decode_for_outputs(records: DataFrame, keep: list) -> DataFrame:
    """Decoded records, to be persisted while several outputs are written.

    Only rejected records keep their ``value``.  It is most of a record, and
    nothing reads it once the fields of an accepted one are known.
    """
    return decode_messages(records, keep=keep).withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))


def ingest_batch(batch: DataFrame, batch_id: int, table: KeyedTable, out: IngestOutputs,
                 record_id=MESSAGE_ID, on_error: str = "reject") -> None:
    """Apply one micro-batch: counts, rejects and the upsert, all idempotent.

    Decoding gives one row per record, so one persisted table serves all three.
    """
    keep = [c for c in batch.columns if c != "key"]
    decoded = decode_for_outputs(batch, keep).persist()
    try:
        (decoded.agg(F.count(F.lit(1)).alias("records"))
         .select(F.lit(int(batch_id)).cast("long").alias("batch_id"), "records")
         .write.mode("overwrite").parquet(f"{out.batch_counts}/batch_id={int(batch_id)}"))
        rejected = decoded.where(F.col("reason").isNotNull())
        if on_error == "fail" and rejected.limit(1).count() > 0:
            raise ValueError(f"batch {batch_id} holds records that cannot be stored")
        rejected = rejected.select(*keep, "reason").dropDuplicates(list(record_id))
        if matching_paths(table.spark, f"{out.rejects}/batch_id=*"):  # a record sent again was rejected before
            earlier = table.spark.read.schema(T.StructType([*rejected.schema, T.StructField("batch_id", T.LongType())])).parquet(out.rejects)
            rejected = rejected.join(earlier.where(F.col("batch_id") < int(batch_id)), list(record_id), "left_anti").select(*rejected.columns)
        rejected.write.mode("overwrite").parquet(f"{out.rejects}/batch_id={int(batch_id)}")
        table.write_batch(decoded.where(F.col("reason").isNull())
                          .select("rowkey", *LISTING_FIELDS, *table.order), batch_id)
    finally:
        decoded.unpersist()


def ingest_batches(records: DataFrame, batch_col: str, table: KeyedTable, out: IngestOutputs,
                   record_id=MESSAGE_ID, attempts: int = 1) -> None:
    """Apply many micro-batches at once: ``batch_col`` holds each record's batch id.

    Every output is written with dynamic partition overwrite, so each batch
    id present replaces its own folder and no other; writing the same
    batches again changes nothing.  This is how a backlog is replayed in one
    job per output instead of one job per batch.  The list of batch ids with
    their counts (not of records) passes through the driver.

    With more than one of ``attempts``, every output is written that often
    under the same ids, as retries after failures would.  The records are read
    and decoded once for all of them.
    """
    recs = records.withColumn("batch_id", F.col(batch_col).cast("long")).drop(batch_col)
    keep = [c for c in recs.columns if c != "key"]
    decoded = decode_for_outputs(recs, keep).persist()

    def write(df: DataFrame, path: str) -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))
    try:
        found = decoded.groupBy("batch_id").agg(F.count(F.lit(1)).alias("records"), F.count("reason").alias("rejected")).collect()
        batch_ids = [r["batch_id"] for r in found]
        with_rejects = {r["batch_id"] for r in found if r["rejected"]}
        counts = table.spark.createDataFrame([(r["batch_id"], r["records"]) for r in found], "batch_id long, records long")
        rejected = decoded.where(F.col("reason").isNotNull()).select(*keep, "reason").dropDuplicates(["batch_id"] + list(record_id))
        accepted = decoded.where(F.col("reason").isNull())
        for _ in range(attempts):
            write(counts, out.batch_counts)
            write(rejected, out.rejects)
            # a batch that had rejects before and has none now is emptied; one file stands for no rejects at all
            stored = {int(p.rpartition("=")[2]) for p in matching_paths(table.spark, f"{out.rejects}/batch_id=*")}
            for n in (stored & set(batch_ids)) - with_rejects if stored else batch_ids[:1]:
                rejected.drop("batch_id").limit(0).write.mode("overwrite").parquet(f"{out.rejects}/batch_id={n}")
            table.write_batches(accepted.select("batch_id", "rowkey", *LISTING_FIELDS, *table.order), batch_ids)
    finally:
        decoded.unpersist()


def _first_batch_id(spark: SparkSession, out: IngestOutputs, table: KeyedTable) -> int:
    """The table's batch id for batch 0 of this checkpoint, fixed when the checkpoint is first used.

    Every checkpoint counts its batches from 0.  A new one on a table that has
    batches goes on after them instead of replacing them.
    """
    path = f"{out.checkpoint}_first_batch"
    if not matching_paths(spark, f"{path}/_SUCCESS"):
        spark.range(1).select(F.lit(table.next_batch_id()).cast("long").alias("first")).write.mode("overwrite").json(path)
    return spark.read.schema("first long").json(path).first()["first"]


def start_ingest(spark: SparkSession, source: DataFrame, root: str,
                 trigger: str = ONE_SECOND, order_schema=MESSAGE_ORDER_SCHEMA,
                 record_id=MESSAGE_ID, query_name: str = None, on_error: str = "reject", after_batch=None):
    """Start the ingest query from ``source`` into the table under ``root``.

    Creates the table if absent (keeping stored rows), checkpoints under
    ``root``, and observes the record count of every micro-batch in the
    query's progress.  ``trigger`` is a processing-time interval, or
    ``"available_now"`` to process what is there and stop.  ``after_batch`` is
    called with the batch id once a batch is written.
    """
    out = IngestOutputs(root)
    table = KeyedTable(spark, out.table, order_schema).create_if_absent()
    first = _first_batch_id(spark, out, table)
    observed = source.observe("batch_records", F.count(F.lit(1)).alias("records"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, first + batch_id, table, out, record_id=record_id, on_error=on_error)
        if after_batch is not None:
            after_batch(first + batch_id)

    writer = observed.writeStream.foreachBatch(apply).option("checkpointLocation", out.checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start(), table, out


def read_rejects(spark: SparkSession, out: IngestOutputs, record_id=MESSAGE_ID) -> DataFrame:
    """Rejected records written so far, each record once (a replayed or
    redelivered record may have been rejected in more than one batch)."""
    rejects = spark.read.parquet(out.rejects)
    return rejects.drop("batch_id").dropDuplicates(list(record_id))


def read_batch_counts(spark: SparkSession, out: IngestOutputs) -> DataFrame:
    """Records per micro-batch, as counted before validation."""
    return spark.read.parquet(out.batch_counts).select("batch_id", "records")
