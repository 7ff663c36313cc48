"""Ordered work over all rows at once, in consecutive ranges.

Rows are sorted into ranges of about equal size, however many share a key, so
no task holds a whole hot key or a whole table.  What crosses the border
between two ranges is settled on tables with a row or two per range.
"""

from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame, Window, functions as F

from listingflow.session import materialize

# Larger tables get more ranges, not longer ones.
ROWS_PER_RANGE = 250_000


def in_ranges(df: DataFrame, *order) -> DataFrame:
    """``df`` with ``_range``: all rows of a range come before those of the next in ``order``.

    Range borders come from a sample, so the result is written once; later
    steps and repeated tasks then see the same ranges.  Each range is a
    partition of the result.
    """
    spark = df.sparkSession
    rows = materialize(spark, df, "unordered")
    ranges = max(ceil(rows.count() / ROWS_PER_RANGE), spark.sparkContext.defaultParallelism)
    placed = rows.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id())
    return materialize(spark, placed, "ranges").repartitionById(ranges, F.col("_range"))


def numbered(df: DataFrame, name: str, *order) -> DataFrame:
    """Adds each row's position in ``order`` as ``name``, from 1.

    The number of rows per range passes through the driver: one number for
    each range.
    """
    placed = in_ranges(df, *order)
    sizes = sorted((r["_range"], r["count"]) for r in placed.groupBy("_range").count().collect())
    before = accumulate((n for _, n in sizes), initial=0)
    starts = F.create_map(*[F.lit(x) for (r, _), b in zip(sizes, before) for x in (r, b)])
    position = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return placed.select(*df.columns, (F.element_at(starts, F.col("_range")) + position).cast("int").alias(name))


def with_previous(df: DataFrame, key: str, order: list, carried: list) -> DataFrame:
    """Adds ``_previous``: the ``carried`` columns of the record before, among those of the same ``key``.

    Null for a key's first record.  Within a range it is the row before.  The
    first row of a range looks for the last row of the nearest earlier range
    that ends with its key; between those two, every row has that key.
    """
    rows = in_ranges(df, key, *order)
    record = F.struct(key, *order, *carried)
    window = Window.partitionBy("_range").orderBy(key, *order)
    rows = rows.withColumn("_lag", F.lag(record).over(window)).withColumn("_is_first", F.row_number().over(window) == 1)

    ends = rows.groupBy("_range").agg(F.min(key).alias("_first_key"), F.max(record).alias("_last"))
    keys = F.array_distinct(F.array("_first_key", F.col("_last")[key]))
    ends = ends.select("_range", "_first_key", "_last", F.explode(keys).alias("_key"))
    earlier = Window.partitionBy("_key").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ended = F.when(F.col("_last")[key] == F.col("_key"), F.col("_last"))
    before = (ends.withColumn("_before", F.last(ended, ignorenulls=True).over(earlier))
              .where(F.col("_key") == F.col("_first_key")).select("_range", "_before"))
    previous = F.when(F.col("_is_first"), F.col("_before")).when(F.col("_lag")[key] == F.col(key), F.col("_lag"))
    return rows.join(before, "_range").select(*df.columns, previous.alias("_previous"))
