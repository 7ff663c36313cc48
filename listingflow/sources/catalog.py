"""Catalog tables and views over stored listings and cells.

Tables are registered over data where it lies (``LOCATION``), never copied,
and every statement is safe to repeat: ``IF NOT EXISTS`` keeps a table and
its rows, ``OR REPLACE`` re-creates a view.  Catalog views read their tables
when queried, so they reflect later writes made through the catalog.
"""

from pyspark.sql import DataFrame, SparkSession

from listingflow.schema import DOUBLE_FIELDS, FLOAT_FIELDS, LISTING_FIELDS, MILEAGE_ALIAS

LISTING_DDL = ("rowkey STRING, model STRING, year STRING, price FLOAT, transmission STRING, "
               "mileage DOUBLE, fuelType STRING, tax DOUBLE, mpg FLOAT, engineSize FLOAT")
CELL_DDL = "rowkey STRING, family STRING, qualifier STRING, value BINARY, version TIMESTAMP_NTZ"


def _quote(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def create_table_if_absent(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Register the keyed listing table at ``location`` unless it exists.

    Rows already stored there are kept and read; an empty location reads as
    an empty table with the ten columns.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({LISTING_DDL}) "
              f"USING parquet LOCATION '{_quote(location)}'")
    return spark.table(name)


def model_count_view(spark: SparkSession, table: str, view: str = "carcountview") -> DataFrame:
    """Store the per-model count view over catalog table ``table``."""
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS "
              f"SELECT model, count(*) AS number FROM {table} GROUP BY model")
    return spark.table(view)


def _float_sql(b: str) -> str:
    unsigned = f"CAST(conv(hex({b}), 16, 10) AS BIGINT)"
    signed = (f"CAST(CASE WHEN {unsigned} >= 2147483648 THEN {unsigned} - 4294967296 "
              f"ELSE {unsigned} END AS INT)")
    return (f"CASE WHEN octet_length({b}) = 4 THEN "
            f"CAST(reflect('java.lang.Float', 'intBitsToFloat', {signed}) AS FLOAT) END")


def _double_sql(b: str) -> str:
    signed = f"CAST(conv(hex({b}), 16, -10) AS BIGINT)"
    return (f"CASE WHEN octet_length({b}) = 8 THEN "
            f"CAST(reflect('java.lang.Double', 'longBitsToDouble', {signed}) AS DOUBLE) END")


def cell_mapping_sql(store: str) -> str:
    """SQL of the typed ten-column view over the cell store ``store``.

    The latest version of each (row key, field) is current; ``milleage`` and
    ``mileage`` are one field; a missing or wrong-length cell reads as null.
    """
    quals = ", ".join(f"'{q}'" for q in LISTING_FIELDS + [MILEAGE_ALIAS])
    picks = ",\n    ".join(
        f"max(CASE WHEN field = '{f}' THEN struct(version, value) END) AS {f}_cell"
        for f in LISTING_FIELDS)
    decoded = []
    for f in LISTING_FIELDS:
        b = f"{f}_cell.value"
        if f in FLOAT_FIELDS:
            decoded.append(f"{_float_sql(b)} AS {f}")
        elif f in DOUBLE_FIELDS:
            decoded.append(f"{_double_sql(b)} AS {f}")
        else:
            decoded.append(f"make_valid_utf8(CAST({b} AS STRING)) AS {f}")
    cols = ",\n  ".join(decoded)
    return (
        f"SELECT rowkey,\n  {cols}\nFROM (\n  SELECT rowkey,\n    {picks}\n  FROM (\n"
        f"    SELECT rowkey, CASE WHEN qualifier = '{MILEAGE_ALIAS}' THEN 'mileage' "
        f"ELSE qualifier END AS field, version, value\n"
        f"    FROM {store}\n    WHERE family = 'cf' AND qualifier IN ({quals})\n  ) counted\n"
        f"  GROUP BY rowkey\n) latest")


def map_cell_table(spark: SparkSession, location: str, store: str = "listing_cell_store",
                   view: str = "listing_cells_mapped") -> DataFrame:
    """Register the stored cells as a table and expose them as typed listing rows."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {store} ({CELL_DDL}) "
              f"USING parquet LOCATION '{_quote(location)}'")
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {cell_mapping_sql(store)}")
    return spark.table(view)
