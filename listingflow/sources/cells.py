"""The keyed table in cell form: one stored version of (rowkey, family, qualifier).

Text cells hold UTF-8 (invalid bytes read as U+FFFD); price, mpg and engineSize hold 4-byte big-endian IEEE
754 floats, and mileage and tax 8-byte doubles.  A scan returns the latest
version of every cell; a row is the set of current cells of one row key.
"""

from pyspark.sql import DataFrame, functions as F

from listingflow.functions import (
    double_from_bytes, double_to_bytes, float_from_bytes, float_to_bytes,
)
from listingflow.schema import (
    CELL_FAMILY, DOUBLE_FIELDS, FLOAT_FIELDS, LISTING_FIELDS, MILEAGE_ALIAS,
)


def latest_cell_versions(cells: DataFrame) -> DataFrame:
    """Current version of every (rowkey, family, qualifier), with its version count.

    One aggregation: the latest (version, value) pair is a ``max`` over
    a struct, which Spark combines map-side before the shuffle.
    """
    return (cells
            .groupBy("rowkey", "family", "qualifier")
            .agg(F.max(F.struct("version", "value")).alias("_latest"),
                 F.count(F.lit(1)).alias("versions"))
            .select("rowkey", "family", "qualifier",
                    F.col("_latest.value").alias("value"),
                    F.col("_latest.version").alias("version"),
                    "versions"))


def _decode(field: str, value):
    if field in FLOAT_FIELDS:
        return float_from_bytes(value)
    if field in DOUBLE_FIELDS:
        return double_from_bytes(value)
    return F.make_valid_utf8(value.cast("string"))


def cells_to_rows(cells: DataFrame, with_versions: bool = False) -> DataFrame:
    """Typed ten-column rows from listing cells.

    Only family ``cf`` and the nine field qualifiers count (``milleage`` is
    ``mileage``); names are case-sensitive.  Per row key and field the cell
    with the latest version is current.  This is one aggregation grouped by
    row key, with one conditional ``max`` per field, instead of a pivot.
    ``with_versions`` adds the version of each field's cell, as ``<field>_version``.
    """
    field = F.when(F.col("qualifier") == MILEAGE_ALIAS, F.lit("mileage")) \
        .otherwise(F.col("qualifier"))
    counted = (cells
               .where((F.col("family") == CELL_FAMILY)
                      & F.col("qualifier").isin(LISTING_FIELDS + [MILEAGE_ALIAS]))
               .select("rowkey", field.alias("field"), "version", "value"))
    latest = [F.max(F.when(F.col("field") == f, F.struct("version", "value"))).alias(f)
              for f in LISTING_FIELDS]
    rows = counted.groupBy("rowkey").agg(*latest)
    versions = [F.col(f)["version"].alias(f"{f}_version") for f in LISTING_FIELDS if with_versions]
    return rows.select("rowkey", *[_decode(f, F.col(f)["value"]).alias(f)
                                   for f in LISTING_FIELDS], *versions)


def rows_to_cells(rows: DataFrame) -> DataFrame:
    """Cells in family ``cf`` for every non-null field of every row.

    Each field is encoded to bytes, then the row is unpivoted into
    (qualifier, value) pairs; null fields give no cell.
    """
    encoded = []
    for f in LISTING_FIELDS:
        if f in FLOAT_FIELDS:
            encoded.append(float_to_bytes(f).alias(f))
        elif f in DOUBLE_FIELDS:
            encoded.append(double_to_bytes(f).alias(f))
        else:
            encoded.append(F.encode(F.col(f), "UTF-8").alias(f))
    wide = rows.select("rowkey", *encoded)
    long = wide.unpivot("rowkey", LISTING_FIELDS, "qualifier", "value")
    return (long.where(F.col("value").isNotNull())
            .select("rowkey", F.lit(CELL_FAMILY).alias("family"), "qualifier", "value"))
