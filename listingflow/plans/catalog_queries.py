"""Catalog jobs: the listing table, its per-model view, and the cell mapping.

A catalog table name is tied to one location, so the names here carry a
short digest of the location: the same data always gets the same name, and
data sets at different locations never share one.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from listingflow.sources import catalog as C
from listingflow.sources.tables import table_path


def name_for(prefix: str, location: str) -> str:
    """A stable catalog name for the data at ``location``."""
    return f"{prefix}_{hashlib.sha1(location.encode('utf-8')).hexdigest()[:10]}"


def create_table_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the keyed table over the stored listings; repeating it keeps the rows."""
    location = table_path(data_dir, "car_listings")
    name = name_for("car_listings", location)
    C.create_table_if_absent(spark, name, location)
    return C.create_table_if_absent(spark, name, location)


def model_count_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored per-model count view (``carcountview``) over the keyed table."""
    location = table_path(data_dir, "car_listings")
    name = name_for("car_listings", location)
    C.create_table_if_absent(spark, name, location)
    return C.model_count_view(spark, name)


def external_table_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored cells exposed as the typed ten-column table, without copying."""
    location = table_path(data_dir, "listing_cells")
    store = name_for("listing_cell_store", location)
    view = name_for("listing_cells_mapped", location)
    C.map_cell_table(spark, location, store, view)
    return C.map_cell_table(spark, location, store, view)
