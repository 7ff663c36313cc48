"""A history of consumed records that forgets what nobody needs any more.

The records lie in versions.  A new version is written completely before
readers are pointed to it, and the old one stays for those who still read it.
"""

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from listingflow.operators.latest import distinct_records, latest_per_key
from listingflow.schema import MESSAGE_ID, MESSAGE_ORDER, MESSAGE_SCHEMA
from listingflow.session import remove_folder
from listingflow.sources.messages import decode_messages


def needed_records(records: DataFrame, days: int) -> DataFrame:
    """The records from which the table can be rebuilt as of any moment of the last ``days`` days.

    These are all records of that term, which ends with the latest one, and
    from before it the record that supplies each listing when the term starts.
    Copies of a record count once.
    """
    start = records.agg(F.max("timestamp") - F.make_dt_interval(F.lit(days))).first()[0]
    in_term = F.col("timestamp") >= F.lit(start).cast("timestamp_ntz")
    others = [c for c in records.columns if c not in MESSAGE_ORDER]
    earlier = decode_messages(records.where(~in_term), keep=records.columns).where("reason is null")
    supplying = latest_per_key(earlier, "rowkey", MESSAGE_ORDER, others)
    return distinct_records(records.where(in_term), MESSAGE_ID).unionByName(supplying.select(*records.columns))


class MessageHistory:
    """The versions of a record history under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._replaced: list[tuple[float, str]] = []
        self._made: set[str] = set()

    def _current(self) -> str:
        pointers = self.spark.read.schema("published timestamp, path string").json(f"{self.root}/_versions")
        return pointers.agg(F.max(F.struct("published", "path"))["path"]).first()[0]

    def read(self) -> DataFrame:
        """The records of the current version."""
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(self._current())

    def replace(self, records: DataFrame) -> None:
        """Makes ``records`` the current version, once they are written completely."""
        path = f"{self.root}/versions/{uuid.uuid4().hex[:12]}"
        records.write.parquet(path)
        self._replaced += [(time.time(), made) for made in self._made - {made for _, made in self._replaced}]
        self._made.add(path)
        self.spark.range(1).select(F.current_timestamp().alias("published"), F.lit(path).alias("path")).write.mode("append").json(f"{self.root}/_versions")

    def expire(self, days: int) -> None:
        """Keeps only `needed_records`; doing it again changes nothing."""
        self.replace(needed_records(self.read(), days))

    def remove_replaced(self, after_seconds: float = 86_400.0) -> list[str]:
        """Removes versions that this object wrote and replaced so long ago that no reader uses them; returns their paths."""
        gone = [path for since, path in self._replaced if time.time() - since >= after_seconds]
        for path in gone:
            remove_folder(self.spark, path)
        self._replaced = [(since, path) for since, path in self._replaced if path not in gone]
        self._made -= set(gone)
        return gone
