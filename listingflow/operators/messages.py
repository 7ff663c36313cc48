"""Packing listing rows into JSON message bodies, as the producer sends them."""

from pyspark.sql import Column, DataFrame, functions as F

from listingflow.schema import LISTING_FIELDS


def listing_json(mileage_name: str = "mileage") -> Column:
    """One JSON object per row: the nine fields in order, nulls left out.

    Strings are JSON-escaped with non-ASCII kept; floats and doubles print
    as Java's shortest text (``18500.0``, ``53.3``, ``1.6777216E7``).
    ``mileage_name="milleage"`` writes the original producer's spelling.
    """
    fields = [F.col(f).alias(mileage_name if f == "mileage" else f) for f in LISTING_FIELDS]
    return F.to_json(F.struct(*fields))


def rows_to_json_messages(rows: DataFrame, mileage_name: str = "mileage") -> DataFrame:
    """``rowkey`` and ``value``, the row's JSON body."""
    return rows.select("rowkey", listing_json(mileage_name).alias("value"))


def keyed_messages(rows: DataFrame, mileage_name: str = "mileage") -> DataFrame:
    """Messages keyed by their row key, so a listing's versions share a partition."""
    return rows.select(F.col("rowkey").alias("key"), listing_json(mileage_name).alias("value"))
