"""Counts records per landing day, and closes each day's figure once.

A day's records are booked on the next day.  When the stream's time has passed
that day, the figure is written and never changes.  Records that come later
are corrections, booked on the date they arrive, so no record is lost.

Layout under the root, each with a folder per micro-batch::

    open/          counts of days that weren't closed when the batch came
    closed/        figures of the days that the batch closed
    corrections/   counts of records for days closed before, or booked later
    clock/         the latest record date seen so far
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from listingflow.schema import MESSAGE_ID
from listingflow.streaming.monitors import start_on_disk

_COUNTS = "day date, booked_on date, records bigint, batch_id bigint"


class DailyIntake:
    """Daily figures of a record stream with ``timestamp`` and ``file_mtime``, kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def start(self, source: DataFrame, trigger: str = "1 second"):
        """Starts the query; each record counts once, however often it is delivered."""
        writer = (source.select(*MESSAGE_ID, "timestamp", "file_mtime").dropDuplicates(MESSAGE_ID).writeStream.foreachBatch(self.apply)
                  .option("checkpointLocation", f"{self.root}/checkpoint").trigger(processingTime=trigger))
        return start_on_disk(self.spark, writer)

    def _stored(self, name: str, through: int = None) -> DataFrame:
        """Counts of one output, of batches up to ``through``."""
        found = self.spark.read.schema(_COUNTS).parquet(f"{self.root}/{name}")
        return found if through is None else found.where(F.col("batch_id") <= through)

    def _clock(self, before: int = None):
        """The latest record date in the batches ``before`` one; None at first."""
        seen = self.spark.read.schema("latest date, batch_id bigint").parquet(f"{self.root}/clock")
        return seen.where(F.lit(True) if before is None else F.col("batch_id") < before).agg(F.max("latest")).first()[0]

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Books one micro-batch; a batch that runs again replaces its outputs."""
        def write(rows: DataFrame, name: str) -> None:
            # dealt to one file only once summed: coalescing would sum every part of the batch in one task
            rows.repartition(1).write.mode("overwrite").parquet(f"{self.root}/{name}/batch_id={batch_id}")

        day = F.to_date(F.coalesce("file_mtime", "timestamp"))
        booked = F.greatest(F.date_add(day, 1), F.to_date("timestamp"))
        counts = batch.groupBy(day.alias("day"), booked.alias("booked_on")).agg(F.count("*").alias("records")).persist()
        try:
            write(batch.agg(F.max(F.to_date("timestamp")).alias("latest")), "clock")
            closed_before = F.lit(self._clock(before=batch_id)).cast("date")
            late = (F.col("booked_on") > F.date_add("day", 1)) | F.coalesce(F.col("booked_on") < closed_before, F.lit(False))
            write(counts.where(late), "corrections")
            write(counts.where(~late), "open")
        finally:
            counts.unpersist()
        closing = F.coalesce(F.col("booked_on") >= closed_before, F.lit(True)) & (F.col("booked_on") < F.lit(self._clock()).cast("date"))
        write(_summed(self._stored("open", batch_id).where(closing)), "closed")

    def read(self) -> DataFrame:
        """Records per day and booking date: closed figures, corrections, and days not yet closed."""
        still_open = self._stored("open").where(F.col("booked_on") >= F.lit(self._clock()).cast("date"))
        return _summed(self._stored("closed").unionByName(self._stored("corrections")).unionByName(still_open))


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("day", "booked_on").agg(F.sum("records").alias("records"))
