"""Reports over the keyed listing table: filters, grouped counts, shares,
ranked totals and top-k.

Every grouped report is a single hash aggregation with a map-side partial
step; model, fuel and year texts are compared exactly (no trimming or case
folding), as they are stored.
"""

from pyspark.sql import DataFrame, Window, functions as F

from listingflow.operators.ranges import numbered
from listingflow.schema import TABLE_COLUMNS


def count_by(df: DataFrame, *cols, name: str = "number") -> DataFrame:
    """Rows per distinct value of ``cols``."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def count_non_null_by(df: DataFrame, group, counted, name: str = "number") -> DataFrame:
    """Rows per ``group`` whose ``counted`` column is not null."""
    return df.groupBy(group).agg(F.count(F.col(counted)).alias(name))


def price_above(df: DataFrame, threshold: float = 50000.0) -> DataFrame:
    """Listings priced strictly above ``threshold`` (null prices excluded)."""
    return df.where(F.col("price") > F.lit(threshold)).select(*TABLE_COLUMNS)


def model_mileage_above(df: DataFrame, model: str = "G Class",
                        mileage: float = 100000.0) -> DataFrame:
    """Listings of exactly ``model`` with mileage strictly above ``mileage``."""
    return (df.where((F.col("model") == F.lit(model)) & (F.col("mileage") > F.lit(mileage)))
            .select(*TABLE_COLUMNS))


def premium_count_by_model(df: DataFrame, threshold: float = 50000.0) -> DataFrame:
    """Per model, listings priced strictly above ``threshold``; models without any are absent.

    The filter sits below the aggregation, so it reaches the Parquet scan.
    """
    return count_by(df.where(F.col("price") > F.lit(threshold)), "model")


def premium_share_by_model(df: DataFrame, threshold: float = 50000.0) -> DataFrame:
    """Per model: all listings, those above ``threshold``, and their share."""
    premium = F.when(F.col("price") > F.lit(threshold), F.lit(1))
    out = df.groupBy("model").agg(F.count(F.lit(1)).alias("number"),
                                  F.count(premium).alias("premium"))
    return out.withColumn("share", F.col("premium") / F.col("number"))


def share_within(df: DataFrame, group: str, sub: str) -> DataFrame:
    """Rows per (group, sub) and their share of the group's rows.

    The share is taken over the aggregated rows (one per pair), so the window
    only sees as many rows per group as the group has distinct ``sub`` values.
    """
    counts = count_by(df, group, sub)
    total = F.sum("number").over(Window.partitionBy(group))
    return counts.withColumn("share", F.col("number") / total)


def price_summary_by_model(df: DataFrame) -> DataFrame:
    """Count, lowest, highest and mean price per model (null prices ignored)."""
    return df.groupBy("model").agg(
        F.count(F.lit(1)).alias("number"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg(F.col("price").cast("double")).alias("avg_price"))


def rank_groups(agg: DataFrame, value: str, key: str, rank_name: str = "rank") -> DataFrame:
    """Rank aggregated groups by ``value`` descending (nulls last), then ``key``."""
    return numbered(agg, rank_name, F.col(value).desc_nulls_last(), F.col(key).asc())


def total_by(df: DataFrame, group: str, measure: str, name: str = "total",
             cast: str = None) -> DataFrame:
    """Sum of ``measure`` per ``group``; null when all of a group's values are."""
    m = F.col(measure) if cast is None else F.col(measure).cast(cast)
    return df.groupBy(group).agg(F.sum(m).alias(name))


def max_by_group(df: DataFrame, group: str, measure: str, name: str = "maximum") -> DataFrame:
    """Largest ``measure`` per ``group``, nulls ignored."""
    return df.groupBy(group).agg(F.max(measure).alias(name))


def top_n(df: DataFrame, n: int, *order) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-k sort, not a full sort)."""
    return df.orderBy(*order).limit(n)


def top_k_per_group(df: DataFrame, group: str, k: int, order, cols) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, numbered from 1.

    ``row_number() <= k`` lets Spark insert a partial window group limit
    before the shuffle, so each task keeps at most ``k`` rows per group and a
    large group is cut down where it is read.
    """
    w = Window.partitionBy(group).orderBy(*order)
    ranked = df.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(*cols)
