"""Last-write-wins: the current record of every key.

The winner of a key is the record with the greatest ordering tuple.  It is
found with one grouped ``max`` over a struct of (ordering columns, payload),
not with ``row_number`` over a window: the aggregation is combined map-side
before the shuffle, so a key that holds a large share of all records (the
demo listing of a feed, say) is reduced in every input task and never lands
whole in one task.
"""

from pyspark.sql import DataFrame, functions as F


def latest_per_key(df: DataFrame, key, order, payload, versions_of=None,
                   versions_name="versions") -> DataFrame:
    """One row per ``key``: its columns ``order`` + ``payload`` from the winner.

    ``key`` is a column name or list of names.  When ``versions_of`` (a list
    of columns identifying a record) is given, also counts the distinct
    records per key, so redelivered copies count once.
    """
    keys = [key] if isinstance(key, str) else list(key)
    carried = list(order) + [c for c in payload if c not in order]
    aggs = [F.max(F.struct(*carried)).alias("_winner")]
    if versions_of:
        aggs.append(F.count_distinct(*[F.col(c) for c in versions_of]).alias(versions_name))
    out = df.groupBy(*keys).agg(*aggs)
    cols = keys + [F.col("_winner")[c].alias(c) for c in carried]
    if versions_of:
        cols.append(versions_name)
    return out.select(*cols)


def distinct_records(df: DataFrame, record_id) -> DataFrame:
    """Drop exact redeliveries: one row per record id (copies are identical)."""
    return df.dropDuplicates(list(record_id))
