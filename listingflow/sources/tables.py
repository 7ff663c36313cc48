"""Reading the input tables of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from listingflow.schema import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (one Parquet dataset each)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table under its declared schema.

    The schema is given rather than inferred, so a column that is missing
    from the files reads as null instead of changing the plan, and Parquet
    column pruning and filter pushdown apply to whatever the caller selects.
    """
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(data_dir, name))
