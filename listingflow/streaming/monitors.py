"""Stream monitors: record counts per second and per minute, and per-model
counts of the keyed table kept up to date as messages arrive.

Windows are taken on the broker time as stored (no time zone), so their
bounds do not depend on the session's time zone.

Time-window counts are written per micro-batch as partial results under
``partials/batch_id=N`` (replaced on retry) and folded when read.  This needs
no state store and no watermark, so no record is ever dropped as late: a
late record simply adds to its window in a later batch's partial.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from listingflow.schema import MESSAGE_ID
from listingflow.sources.messages import decode_messages

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _foreach_batch_partials(source: DataFrame, partial_fn, root: str, trigger: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        partial_fn(batch).write.mode("overwrite").parquet(f"{root}/partials/batch_id={int(batch_id)}")
    w = source.writeStream.foreachBatch(apply).option("checkpointLocation", f"{root}/checkpoint")
    w = w.trigger(availableNow=True) if trigger == "available_now" else w.trigger(processingTime=trigger)
    return w.start()


def start_on_disk(spark: SparkSession, writer):
    """Starts a query whose state lies in a store on disk (RocksDB)."""
    usual = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        if usual is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, usual)


def second_counts_partial(batch: DataFrame) -> DataFrame:
    """Delivered records per whole second of broker time in one batch."""
    second = F.window("timestamp", "1 second").start
    return batch.groupBy(second.alias("batch_start")).agg(F.count(F.lit(1)).alias("records"))


def start_second_counts(source: DataFrame, root: str, trigger: str = "1 second"):
    """Count each second's records as the stream runs."""
    return _foreach_batch_partials(source, second_counts_partial, root, trigger)


def read_second_counts(spark: SparkSession, root: str) -> DataFrame:
    return (spark.read.parquet(f"{root}/partials").groupBy("batch_start")
            .agg(F.sum("records").cast("bigint").alias("records")))


def minute_partial(batch: DataFrame) -> DataFrame:
    """Deliveries per record and one-minute window of broker time in one batch."""
    window_start = F.window("timestamp", "1 minute").start
    return (batch.groupBy("topic", window_start.alias("window_start"), "partition", "offset")
            .agg(F.count(F.lit(1)).alias("deliveries")))


def start_minute_counts(source: DataFrame, root: str, trigger: str = "1 second"):
    """Per-topic, per-minute delivery counts as the stream runs."""
    return _foreach_batch_partials(source, minute_partial, root, trigger)


def read_minute_counts(spark: SparkSession, root: str) -> DataFrame:
    """deliveries and distinct records per topic and minute, over all batches.

    A record delivered in several batches is one record; its copies share
    its timestamp and so its window.
    """
    per_record = (spark.read.parquet(f"{root}/partials")
                  .groupBy("topic", "window_start", "partition", "offset")
                  .agg(F.sum("deliveries").alias("deliveries")))
    return (per_record.groupBy("topic", "window_start")
            .agg(F.sum("deliveries").cast("bigint").alias("deliveries"),
                 F.count(F.lit(1)).alias("records")))


def start_model_counts(stream: DataFrame, root: str, trigger: str = "1 second",
                       price_above: float = None):
    """Keep per-model counts of current row keys up to date as messages arrive.

    Model and price are part of the row key, so a key never changes model or
    crosses the price threshold: each model counts the distinct accepted row
    keys seen so far.  Spark's streaming deduplication keeps the seen keys in
    a state store on disk (RocksDB), partitioned by key; the per-model counts are
    a streaming aggregation in update mode, and every micro-batch writes the
    models it changed under ``updates/batch_id=N``.
    """
    decoded = decode_messages(stream)
    accepted = decoded.where(F.col("reason").isNull())
    if price_above is not None:
        accepted = accepted.where(F.col("price") > F.lit(price_above))
    counts = (accepted.select("rowkey", "model").dropDuplicates(["rowkey"])
              .groupBy("model").agg(F.count(F.lit(1)).alias("number")))

    def apply(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
         .write.mode("overwrite").parquet(f"{root}/updates/batch_id={int(batch_id)}"))

    w = (counts.writeStream.outputMode("update").foreachBatch(apply)
         .option("checkpointLocation", f"{root}/checkpoint"))
    w = w.trigger(availableNow=True) if trigger == "available_now" else w.trigger(processingTime=trigger)
    return start_on_disk(stream.sparkSession, w)


def read_model_counts(spark: SparkSession, root: str) -> DataFrame:
    """The latest count of every model."""
    from pyspark.sql import types as T
    from pyspark.errors import AnalysisException
    try:
        up = spark.read.parquet(f"{root}/updates")
    except AnalysisException:
        return spark.createDataFrame([], T.StructType([T.StructField("model", T.StringType()),
                                                       T.StructField("number", T.LongType())]))
    return (up.groupBy("model").agg(F.max(F.struct("batch_id", "number")).alias("_l"))
            .select("model", F.col("_l.number").alias("number")))


def distinct_rejects_by(rejects: DataFrame, *cols) -> DataFrame:
    """Distinct rejected records per ``cols``."""
    return rejects.groupBy(*cols).agg(F.count_distinct(*MESSAGE_ID).alias("number"))
