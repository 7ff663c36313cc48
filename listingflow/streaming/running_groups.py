"""Number, total and highest price of the current listings per group, after every micro-batch.

A later record can replace a listing and move it to another group.  So each
micro-batch is first written to a keyed table, which tells what it changed: the
listings it put in, counted as plus one, and those they replaced, as minus one.
Counts and totals add up from these.  A highest price can't be subtracted, so
each group keeps its highest prices with their numbers of listings.  When the
last of them is gone, the group's prices are read from the table again.

Layout under the root::

    table/               the keyed table of the job
    changes/batch_id=N   signed numbers of listings per group and price
    state/batch_id=N     all groups as they stand after batch N
    ranking/batch_id=N   the groups with the highest totals after batch N
"""

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from listingflow.schema import FIELD_TYPES, LISTING_FIELDS
from listingflow.session import matching_paths
from listingflow.sources.messages import decode_messages
from listingflow.streaming.keyed_table import KeyedTable


class RunningGroups:
    """Running figures per ``groups`` (listing fields), kept under ``root``.

    ``reserve`` highest prices are kept for each group.  With ``ranked``, so many
    groups are ranked by their totals after each batch.  After every
    ``compact_every`` batches the keyed table is compacted.
    """

    def __init__(self, spark: SparkSession, root: str, groups: list, reserve: int = 20, ranked: int = 0, compact_every: int = 100):
        self.spark, self.root, self.groups = spark, root.rstrip("/"), list(groups)
        self.reserve, self.ranked, self.compact_every = reserve, ranked, compact_every
        self.table = KeyedTable(spark, f"{self.root}/table")
        price = T.StructType([T.StructField("price", T.FloatType()), T.StructField("number", T.LongType())])
        self.schema = T.StructType([T.StructField(name, kind) for name, kind in [
            *[(g, FIELD_TYPES[g]) for g in self.groups], ("number", T.LongType()), ("total_price", T.DoubleType()),
            ("floor", T.FloatType()), ("highest", T.ArrayType(price))]])

    def start(self, source: DataFrame, trigger: str = "1 second"):
        """Starts the query that keeps the figures up to date."""
        self.table.create_if_absent()
        return (source.writeStream.foreachBatch(self.apply).option("checkpointLocation", f"{self.root}/checkpoint")
                .trigger(processingTime=trigger).start())

    def _finished(self) -> list:
        """Ids of the batches whose last output is complete."""
        markers = matching_paths(self.spark, f"{self.root}/{'ranking' if self.ranked else 'state'}/batch_id=*/_SUCCESS")
        return sorted(int(p.removesuffix("/_SUCCESS").rpartition("=")[2]) for p in markers)

    def _state(self, batch_ids: list) -> DataFrame:
        if not batch_ids:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/state/batch_id={batch_ids[-1]}")

    def read(self) -> DataFrame:
        """groups, number, total_price and highest_price after the last finished batch."""
        return self._state(self._finished()).select(*self.groups, "number", "total_price", F.get("highest", F.lit(0))["price"].alias("highest_price"))

    def ranking(self) -> DataFrame:
        """rank, groups and total_price of the first groups after the last finished batch."""
        return self.spark.read.parquet(f"{self.root}/ranking/batch_id={self._finished()[-1]}")

    def _rank(self, state: DataFrame) -> DataFrame:
        order = [F.desc("total_price"), *self.groups]
        first = state.select(*self.groups, "total_price").orderBy(*order).limit(self.ranked)
        return first.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *self.groups, "total_price")  # ``ranked`` rows

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Applies one micro-batch; one that was applied before changes nothing."""
        finished = self._finished()
        if batch_id in finished:
            return
        accepted = decode_messages(batch).where("reason is null")
        self.table.write_batch(accepted.select("rowkey", *LISTING_FIELDS, *self.table.order), batch_id)
        changed = self.table.changes(batch_id).groupBy(*self.groups, "price").agg(F.sum("sign").alias("number")).where("number <> 0")
        changed.write.mode("overwrite").parquet(f"{self.root}/changes/batch_id={batch_id}")
        changed = self.spark.read.parquet(f"{self.root}/changes/batch_id={batch_id}")

        before = self._state([n for n in finished if n < batch_id])
        figures = before.select(*self.groups, "number", "total_price").unionByName(
            changed.select(*self.groups, "number", (F.col("price").cast("double") * F.col("number")).alias("total_price")))
        figures = figures.groupBy(*self.groups).agg(F.sum("number").alias("number"), F.sum("total_price").alias("total_price")).where("number > 0")
        prices = before.select(*self.groups, F.inline("highest")).unionByName(changed.select(*self.groups, "price", "number"))
        prices = prices.groupBy(*self.groups, "price").agg(F.sum("number").alias("number"))
        state = self._with_highest(figures, prices, before.select(*self.groups, "floor"))

        path = f"{self.root}/state/batch_id={batch_id}"
        empty = state.where("size(highest) = 0").select(*self.groups, "number", "total_price")
        if not empty.isEmpty():  # their reserves have run out
            listed = self.table.read().join(empty.select(*self.groups), self.groups, "left_semi").groupBy(*self.groups, "price").agg(F.count("*").alias("number"))
            state = state.where("size(highest) > 0").unionByName(self._with_highest(empty, listed, before.select(*self.groups, "floor").limit(0)))
        state.write.mode("overwrite").parquet(path)
        if self.ranked:
            self._rank(self.spark.read.schema(self.schema).parquet(path)).write.mode("overwrite").parquet(f"{self.root}/ranking/batch_id={batch_id}")
        if (batch_id + 1) % self.compact_every == 0:
            self.table.compact()

    def _with_highest(self, figures: DataFrame, prices: DataFrame, floors: DataFrame) -> DataFrame:
        """Adds each group's highest prices; those under the group's floor aren't all known and are left out."""
        known = prices.join(floors, self.groups, "left").where("number > 0 and (floor is null or price >= floor)")
        place = F.row_number().over(Window.partitionBy(*self.groups).orderBy(F.desc("price")))
        kept = known.withColumn("place", place).where(F.col("place") <= self.reserve + 1).groupBy(*self.groups).agg(
            F.sort_array(F.collect_list(F.struct("price", "number")), asc=False).alias("highest"), F.first("floor").alias("floor"))
        more = F.size("highest") > self.reserve
        lowest = F.element_at(F.slice("highest", 1, self.reserve), -1)["price"]
        kept = kept.select(*self.groups, F.when(more, lowest).otherwise(F.col("floor")).alias("floor"), F.slice("highest", 1, self.reserve).alias("highest"))
        return figures.join(kept, self.groups, "left").select(
            *self.groups, "number", "total_price", "floor", F.coalesce("highest", F.array().cast(self.schema["highest"].dataType)).alias("highest"))
