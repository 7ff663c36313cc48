"""Totals and maxima per stock index (``stocktrades``)."""

from pyspark.sql import DataFrame, SparkSession

from listingflow.operators import reports as R
from listingflow.sources import read_table


def trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stocktrades")


def sum_volume_by_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total traded volume per exact index text; null when all volumes are."""
    return R.total_by(trades(spark, data_dir), "index", "volume", "total")


def max_close_by_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest US-dollar close per exact index text."""
    return R.max_by_group(trades(spark, data_dir), "index", "closeUSD", "maximum")


def rank_indexes_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexes ranked by total volume, largest first, nulls last."""
    return R.rank_groups(sum_volume_by_index(spark, data_dir), "total", "index")


def rank_indexes_by_max_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexes ranked by highest US-dollar close, largest first, nulls last."""
    return R.rank_groups(max_close_by_index(spark, data_dir), "maximum", "index")


# Plain SQL of what the reports above return, over table ``stocktrades``.
SUM_VOLUME_BY_INDEX_SQL = (
    'SELECT "index", CAST(sum(volume) AS BIGINT) AS total FROM stocktrades GROUP BY "index"')
MAX_CLOSE_BY_INDEX_SQL = (
    'SELECT "index", max(closeUSD) AS maximum FROM stocktrades GROUP BY "index"')
RANK_INDEXES_BY_VOLUME_SQL = """
SELECT "index", total, row_number() OVER (ORDER BY total DESC NULLS LAST, "index") AS rank
FROM (SELECT "index", CAST(sum(volume) AS BIGINT) AS total
      FROM stocktrades GROUP BY "index") t"""
RANK_INDEXES_BY_MAX_CLOSE_SQL = """
SELECT "index", maximum, row_number() OVER (ORDER BY maximum DESC NULLS LAST, "index") AS rank
FROM (SELECT "index", max(closeUSD) AS maximum FROM stocktrades GROUP BY "index") t"""
