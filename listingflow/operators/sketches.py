"""Cheap estimates for large feeds: distinct keys, heavy keys, price quantiles.

All three are single aggregations whose buffers are small and mergeable, so
they are combined map-side and need no sort of the data.
"""

import math

from pyspark.sql import DataFrame, functions as F

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error about 1/accuracy of the rows.
QUANTILE_ACCURACY = 10000
# Keys that the frequent-items sketch keeps apart.
TRACKED_KEYS = 10000


def approx_distinct(df: DataFrame, col: str, name: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row: an estimate of the number of distinct ``col`` values."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("bigint").alias(name))


def heavy_keys(df: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Keys that hold more than ``share`` of all rows, with estimated counts.

    One pass with a frequent-items sketch of fixed size; tasks merge their
    sketches.  Estimates are off by at most 0.03% of the rows.  Keys above
    three quarters of ``share`` are reported, so none above it is missed and
    none below half of it appears.
    """
    reported = 0.75 * share
    top = F.expr(f"approx_top_k(`{key}`, {math.ceil(1 / reported)}, {TRACKED_KEYS})")
    found = df.agg(F.count(F.lit(1)).alias("rows"), top.alias("top")).select("rows", F.explode("top").alias("t"))
    return (found.where(F.col("t.count") > reported * F.col("rows"))
            .select(F.col("t.item").alias(key), F.col("t.count").alias("estimate")))


def quantiles_by(df: DataFrame, group: str, col: str, probs, names, dtype: str,
                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of ``col`` per ``group``, nulls ignored."""
    q = F.percentile_approx(F.col(col), list(probs), accuracy)
    out = df.where(F.col(col).isNotNull()).groupBy(group).agg(q.alias("_q"))
    return out.select(group, *[F.col("_q")[i].cast(dtype).alias(n) for i, n in enumerate(names)])
