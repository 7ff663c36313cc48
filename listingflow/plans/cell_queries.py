"""Import and export of the keyed table in cell form (``listing_cells``)."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from listingflow.operators.latest import latest_per_key
from listingflow.schema import LISTING_FIELDS, MESSAGE_ORDER
from listingflow.session import materialize, new_run_dir
from listingflow.sources import (
    cells_to_rows as _cells_to_rows, decode_messages, latest_cell_versions as _latest_versions,
    read_table, rows_to_cells as _rows_to_cells,
)


def cells_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed listing rows from the current cell versions."""
    return _cells_to_rows(read_table(spark, data_dir, "listing_cells"))


def latest_cell_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every cell and how many versions it has."""
    return _latest_versions(read_table(spark, data_dir, "listing_cells"))


def rows_to_cells(spark: SparkSession, data_dir: str, out: str = None) -> DataFrame:
    """Export the listing table as cells, written as a Parquet table, and read back."""
    out = out or new_run_dir(spark, "cells_export")
    _rows_to_cells(read_table(spark, data_dir, "car_listings")).write.parquet(out)
    return spark.read.parquet(out)


def migrate_store_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing table merged from the exported cells and the messages, the later write of each field winning.

    A message writes all fields at its broker time and beats a cell of the same
    time.  Messages that can't become a listing go to an output of their own.
    """
    decoded = materialize(spark, decode_messages(read_table(spark, data_dir, "listing_messages")), "decoded")
    materialize(spark, decoded.where("reason is not null").select(*MESSAGE_ORDER, "reason"), "rejected_messages")
    written = latest_per_key(decoded.where("reason is null"), "rowkey", MESSAGE_ORDER, LISTING_FIELDS).alias("m")
    stored = _cells_to_rows(read_table(spark, data_dir, "listing_cells"), with_versions=True).alias("c")

    def later(field: str):
        from_cell = F.col("m.timestamp").isNull() | (F.col(f"c.{field}_version") > F.col("m.timestamp"))
        return F.when(from_cell, F.col(f"c.{field}")).otherwise(F.col(f"m.{field}")).alias(field)

    merged = written.join(stored, F.col("m.rowkey") == F.col("c.rowkey"), "full")
    return materialize(spark, merged.select(F.coalesce("m.rowkey", "c.rowkey").alias("rowkey"), *map(later, LISTING_FIELDS)), "merged_table")


# Plain SQL of what ``latest_cell_versions`` returns, over ``listing_cells``.
LATEST_CELL_VERSIONS_SQL = """
SELECT rowkey, family, qualifier, arg_max(value, version) AS value, max(version) AS version,
       count(*) AS versions
FROM listing_cells GROUP BY rowkey, family, qualifier"""
