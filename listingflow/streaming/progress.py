"""Stores what streaming queries report about their micro-batches."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener

from listingflow.session import write_text

_SCHEMA = "query string, batch_id long, finished string, records long, seconds double"


class StoredProgress(StreamingQueryListener):
    """Writes one JSON row for each micro-batch that counts its records as ``batch_records``.

    Add it with ``spark.streams.addListener``.  A batch that runs again after a
    restart replaces its row.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        counted = progress.observedMetrics.get("batch_records")
        if counted is not None:
            row = {"query": str(progress.id), "batch_id": progress.batchId, "finished": progress.timestamp, "records": counted["records"],
                   "seconds": progress.batchDuration / 1000}
            write_text(self.spark, f"{self.folder}/{progress.id}-{progress.batchId}.json", json.dumps(row))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def read_progress(spark: SparkSession, folder: str) -> DataFrame:
    """The stored rows: query, batch_id, finished, records, seconds."""
    return spark.read.schema(_SCHEMA).json(folder)
