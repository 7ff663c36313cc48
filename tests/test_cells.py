"""Cell import and export."""

import os

from pyspark.sql import functions as F

from listingflow.sources import cells_to_rows, rows_to_cells
from listingflow.sources.catalog import map_cell_table
from helpers import rows


def test_rows_to_cells_round_trip(spark, data_root):
    for folder in ["sf0.001", "odd"]:
        cars = spark.read.parquet(os.path.join(data_root, folder, "car_listings.parquet"))
        cells = rows_to_cells(cars).withColumn("version", F.lit("2026-01-01").cast("timestamp_ntz"))
        back = cells_to_rows(cells)
        # rows whose every field is null give no cells and so no row
        assert rows(back) == rows(cars.join(back.select("rowkey"), "rowkey", "left_semi"))
        assert back.count() == cars.count()


def test_catalog_mapping_equals_import(spark, small):
    path = os.path.join(small, "listing_cells.parquet")
    mapped = map_cell_table(spark, path, "cells_store_test", "cells_mapped_test")
    map_cell_table(spark, path, "cells_store_test", "cells_mapped_test")
    assert rows(mapped) == rows(cells_to_rows(spark.read.parquet(path)))
