"""The keyed listing table: last write wins per row key, kept as Parquet.

Layout under the table root::

    batches/span=K/batch_id=N/  the accepted records of micro-batch N, already
                                reduced to one (latest) row per row key, with
                                the columns that order writes; K is N / 1000
    snapshots/<id>/bucket=B/    a compacted table: one row per row key, with
                                the same columns; a row key's hash gives its
                                bucket, and files are sorted by row key
    _snapshots/                 one JSON row per compaction: snapshot path, the
                                folders of its buckets, the last batch id folded
                                into it, and when

A micro-batch write replaces its own folder, so a retried batch changes
nothing.  A batch counts once its folder holds the marker of a finished write;
readers and compaction pass over others.  Readers take the latest snapshot,
add the batches after it, and keep per row key the row with the greatest
ordering tuple.  Rows that no later batch writes are read as they lie, without
a shuffle, and filters on them reach the scan.  Compaction folds the finished
batches into a new snapshot, which it publishes when it is complete; buckets
without new rows keep their files.  Spans wholly before the
snapshot are never listed again, so reads don't grow with history; their
folders can be removed at any time.

One job at a time writes to a table.  A new checkpoint on a table with batches
goes on after the last of them (see ``start_ingest``).
"""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.errors import AnalysisException

from listingflow.operators.latest import latest_per_key
from listingflow.schema import LISTING_FIELDS, TABLE_COLUMNS, TABLE_SCHEMA
from listingflow.session import mark_complete, matching_paths

# Batches whose folders share a parent; readers list whole parents.
BATCHES_PER_SPAN = 1000

MESSAGE_ORDER_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])

LINE_ORDER_SCHEMA = T.StructType([
    T.StructField("file_mtime", T.TimestampNTZType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
])

# Records published from files: the file's order first, then the topic's.
FILE_MESSAGE_ORDER_SCHEMA = T.StructType([
    T.StructField("file_mtime", T.TimestampNTZType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    *MESSAGE_ORDER_SCHEMA.fields,
])

_POINTER_SCHEMA = T.StructType([
    T.StructField("through_batch", T.LongType()),
    T.StructField("published", T.TimestampType()),
    T.StructField("path", T.StringType()),
    T.StructField("buckets", T.ArrayType(T.StringType())),
])


class KeyedTable:
    """A last-write-wins table of listings rooted at ``root``.

    ``order_schema`` names and types the columns that decide which write is
    last (broker time and topic position by default).  ``buckets`` is the
    number of parts that compaction writes; it can't change once there is a
    snapshot.
    """

    def __init__(self, spark: SparkSession, root: str,
                 order_schema: T.StructType = MESSAGE_ORDER_SCHEMA, buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.order_schema = order_schema
        self.order = [f.name for f in order_schema.fields]
        self.buckets = buckets
        self.bucket = F.pmod(F.hash("rowkey"), F.lit(buckets))
        self.batches = f"{self.root}/batches"
        self.pointers = f"{self.root}/_snapshots"
        self.batch_schema = T.StructType(
            list(TABLE_SCHEMA.fields) + list(order_schema.fields))

    # -- creation -----------------------------------------------------------

    def create_if_absent(self) -> "KeyedTable":
        """Create the table unless it exists; rows already stored are kept.

        Writes an empty batch ``-1`` with mode ``ignore``, which does nothing
        when that folder exists.  Safe to run again in any session.
        """
        empty = self.spark.createDataFrame([], self.batch_schema)
        empty.write.mode("ignore").parquet(self._folder(-1))
        return self

    def adopt_snapshot(self, path: str, through_batch: int = -1) -> "KeyedTable":
        """Use the ten-column table at ``path`` as the snapshot through ``through_batch``.

        Registers the existing files without copying them.
        """
        self._publish_snapshot(path, through_batch)
        return self

    # -- writes -------------------------------------------------------------

    def _folder(self, batch_id: int) -> str:
        return f"{self.batches}/span={batch_id // BATCHES_PER_SPAN}/batch_id={batch_id}"

    def write_batch(self, accepted: DataFrame, batch_id: int) -> None:
        """Replace micro-batch ``batch_id`` with the latest accepted row per key.

        ``accepted`` holds decoded listing rows with ``rowkey`` and the
        ordering columns.  The batch is reduced before it is written, so a
        key written many times in one batch is stored once.
        """
        reduced = latest_per_key(accepted, "rowkey", self.order, LISTING_FIELDS)
        (reduced.select(*self.batch_schema.names)
         .write.mode("overwrite").parquet(self._folder(int(batch_id))))

    def write_batches(self, accepted: DataFrame, batch_ids: list) -> None:
        """Replace the micro-batches ``batch_ids`` with the rows of ``accepted`` (column ``batch_id``).

        One job writes them all.  Each gets an empty row (no row key), so a
        batch that no longer has an accepted row is replaced too.
        """
        reduced = latest_per_key(accepted, ["batch_id", "rowkey"], self.order, LISTING_FIELDS)
        empty = self.spark.createDataFrame([(int(n),) for n in batch_ids], "batch_id long")
        (reduced.select(*self.batch_schema.names, "batch_id")
         .unionByName(empty, allowMissingColumns=True)
         .withColumn("span", F.floor(F.col("batch_id") / BATCHES_PER_SPAN))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("span", "batch_id").parquet(self.batches))
        for n in batch_ids:
            mark_complete(self.spark, self._folder(int(n)))

    def next_batch_id(self) -> int:
        """One more than the greatest batch id used so far (0 for a new table)."""
        snapshot = self.current_snapshot()
        last = -1 if snapshot is None else snapshot[1]
        return max([last, *self._batch_ids(last, finished=False)]) + 1

    # -- reads --------------------------------------------------------------

    def _batch_ids(self, after: int, finished: bool = True) -> list:
        """Ids greater than ``after`` of the (finished) batches, listing only the spans that can hold them."""
        spans = [int(path.rpartition("=")[2]) for path in matching_paths(self.spark, f"{self.batches}/span=*")]
        found = []
        for span in spans:
            if span >= after // BATCHES_PER_SPAN:
                marker = "/_SUCCESS" if finished else ""
                paths = matching_paths(self.spark, f"{self.batches}/span={span}/batch_id=*{marker}")
                found += [int(path.removesuffix(marker).rpartition("=")[2]) for path in paths]
        return sorted(n for n in found if n > after)

    def _pointer(self):
        """The pointer to the latest published snapshot, or None."""
        try:
            ptr = self.spark.read.schema(_POINTER_SCHEMA).json(self.pointers)
        except AnalysisException:
            return None
        return ptr.agg(F.max(F.struct("through_batch", "published", "path", "buckets")).alias("p")).first()["p"]

    def current_snapshot(self):
        """(path, through_batch) of the latest published snapshot, or None."""
        pointer = self._pointer()
        return None if pointer is None else (pointer["path"], int(pointer["through_batch"]))

    def read(self, with_order: bool = False) -> DataFrame:
        """The current table: one row per row key, the ten reader columns.

        ``with_order`` adds the ordering columns of the record that supplied the row.
        """
        pointer = self._pointer()
        ids = self._batch_ids(-1 if pointer is None else pointer["through_batch"])
        return self._current(pointer, ids).select(*(self.batch_schema.names if with_order else TABLE_COLUMNS))

    def read_keys(self, keys: list) -> DataFrame:
        """The current rows of a few row keys, read from their buckets and sorted files only."""
        pointer = self._pointer()
        ids = self._batch_ids(-1 if pointer is None else pointer["through_batch"])
        asked = self.spark.createDataFrame([(k,) for k in set(keys)], "rowkey string")
        by_bucket = {row["b"]: row["keys"] for row in asked.groupBy(self.bucket.alias("b")).agg(F.collect_list("rowkey").alias("keys")).collect()}
        parts = [self._files([self._folder(n) for n in ids]).where(F.col("rowkey").isin(list(keys)))]
        if pointer is not None and pointer["buckets"] is None:
            parts.append(self._files([pointer["path"]]).where(F.col("rowkey").isin(list(keys))))
        elif pointer is not None:
            parts += [self._files([folder]).where(F.col("rowkey").isin(by_bucket[number]))
                      for number, folder in _numbered(pointer["buckets"]) if number in by_bucket]
        return latest_per_key(reduce(DataFrame.unionByName, parts), "rowkey", self.order, LISTING_FIELDS).select(*TABLE_COLUMNS)

    def changes(self, batch_id: int) -> DataFrame:
        """What micro-batch ``batch_id`` changed in the table of the batches before it.

        One row with ``sign`` 1 for each listing that it wrote, and one with
        ``sign`` -1 for each that a write replaced.  A record that came too
        late to change anything gives no row.
        """
        written = self._files([self._folder(batch_id)]).where(F.col("rowkey").isNotNull())
        pointer = self._pointer()
        through = -1 if pointer is None else pointer["through_batch"]
        if through >= batch_id:
            raise ValueError(f"batch {batch_id} is compacted, so what it changed is no longer known")
        keys = written.select("rowkey")
        earlier = self._files([self._folder(n) for n in self._batch_ids(through) if n < batch_id]
                              + ([] if pointer is None else pointer["buckets"] or [pointer["path"]]))
        before = latest_per_key(earlier.join(keys, "rowkey", "left_semi"), "rowkey", self.order, LISTING_FIELDS)
        old, new = (F.struct(*self.order, *LISTING_FIELDS) for _ in range(2))
        both = written.select("rowkey", new.alias("new")).join(before.select("rowkey", old.alias("old")), "rowkey", "left")
        won = both.where(F.col("old").isNull() | (F.col("new") > F.col("old")))
        signed = F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("row")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("row")))
        return won.select("rowkey", F.inline(signed)).where("row is not null").select("sign", "rowkey", *[f"row.{f}" for f in LISTING_FIELDS])

    def _files(self, folders: list) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.batch_schema)
        # each folder is named, so the numbers in the paths don't become columns
        return self.spark.read.schema(self.batch_schema).option("recursiveFileLookup", "true").parquet(*folders)

    def _current(self, pointer, batch_ids: list) -> DataFrame:
        """The current rows with the ordering columns that made them win.

        Snapshots keep these columns, so a late record never replaces a newer
        one that was compacted; rows of an adopted table have none and lose to
        any record.
        """
        recent = self._files([self._folder(n) for n in batch_ids]).where(F.col("rowkey").isNotNull())
        if pointer is None or pointer["buckets"] is None:  # an adopted table may repeat a row key
            rows = recent if pointer is None else recent.unionByName(self._files([pointer["path"]]))
            return latest_per_key(rows.where(F.col("rowkey").isNotNull()), "rowkey", self.order, LISTING_FIELDS)
        stored = self._files(pointer["buckets"])
        if not batch_ids:
            return stored
        keys = recent.select("rowkey").distinct()
        touched = stored.join(keys, "rowkey", "left_semi").unionByName(recent)
        untouched = stored.join(keys, "rowkey", "left_anti")
        return untouched.unionByName(latest_per_key(touched, "rowkey", self.order, LISTING_FIELDS).select(*stored.columns))

    # -- compaction ---------------------------------------------------------

    def compact(self) -> str:
        """Fold the finished batches into a new snapshot; return the folder of what it wrote.

        Only batches before the first unfinished one are folded: a batch that
        is being written stays to be read on top of the snapshot.  Only buckets
        with rows of these batches are written again, at first all of them.
        """
        pointer = self._pointer()
        last = -1 if pointer is None else pointer["through_batch"]
        finished = self._batch_ids(last)
        open_ids = set(self._batch_ids(last, finished=False)) - set(finished)
        folded = [n for n in finished if not open_ids or n < min(open_ids)]
        rows = self._files([self._folder(n) for n in folded]).where(F.col("rowkey").isNotNull())
        kept = {}
        if pointer is not None and pointer["buckets"] is None:
            rows = rows.unionByName(self._files([pointer["path"]]))
        elif pointer is not None:
            kept = dict(_numbered(pointer["buckets"]))
            new = [row["b"] for row in rows.select(self.bucket.alias("b")).distinct().collect()]  # at most one for each bucket
            rows = rows.unionByName(self._files([kept.pop(b) for b in new if b in kept]))
        path = f"{self.root}/snapshots/{uuid.uuid4().hex[:12]}"
        # a task for each bucket: grouped by bucket and key, so one shuffle serves both the last write and the files
        dealt = rows.where(F.col("rowkey").isNotNull()).withColumn("bucket", self.bucket).repartitionById(self.buckets, F.col("bucket"))
        (latest_per_key(dealt, ["bucket", "rowkey"], self.order, LISTING_FIELDS)
         .select(*self.batch_schema.names, "bucket").sortWithinPartitions("bucket", "rowkey")
         .write.partitionBy("bucket").parquet(path))
        kept |= dict(_numbered(matching_paths(self.spark, f"{path}/bucket=*")))
        self._publish_snapshot(path, max([last, *folded]), [kept[b] for b in sorted(kept)])
        return path

    def _publish_snapshot(self, path: str, through_batch: int, buckets: list = None) -> None:
        row = self.spark.createDataFrame([(int(through_batch), path, buckets)], "through_batch long, path string, buckets array<string>")
        row.withColumn("published", F.current_timestamp()).coalesce(1).write.mode("append").json(self.pointers)


def _numbered(folders: list) -> list:
    """(bucket, folder) of each bucket's folder."""
    return [(int(folder.rstrip("/").rpartition("=")[2]), folder) for folder in folders]
