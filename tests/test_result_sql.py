"""Queries with a plain-SQL statement of their result, checked on DuckDB."""

import os

import duckdb
import pytest

from listingflow.plans import (
    catalog_queries, cell_queries, file_topic_queries, listing_reports,
    price_reports, stock_reports, stream_jobs,
)
from listingflow.plans.result_sql import ORACLE_SQL
from helpers import duck_rows, rows

QUERIES = {
    "table_row_count": listing_reports.table_row_count,
    "count_by_model": listing_reports.count_by_model,
    "count_by_fuel_type": listing_reports.count_by_fuel_type,
    "count_by_transmission": listing_reports.count_by_transmission,
    "count_models_by_year": listing_reports.count_models_by_year,
    "count_by_model_and_year": listing_reports.count_by_model_and_year,
    "premium_count_by_model": listing_reports.premium_count_by_model,
    "premium_share_by_model": listing_reports.premium_share_by_model,
    "fuel_share_by_model": listing_reports.fuel_share_by_model,
    "price_summary_by_model": listing_reports.price_summary_by_model,
    "top_priced_per_model": listing_reports.top_priced_per_model,
    "top_model_counts": listing_reports.top_model_counts,
    "preview_first_rows": listing_reports.preview_first_rows,
    "listings_price_above": listing_reports.listings_price_above,
    "g_class_high_mileage": listing_reports.g_class_high_mileage,
    "project_reader_columns": listing_reports.project_reader_columns,
    "create_table_if_absent": catalog_queries.create_table_if_absent,
    "default_missing_numbers": listing_reports.default_missing_numbers,
    "model_count_view": catalog_queries.model_count_view,
    "temp_view_sql": listing_reports.temp_view_sql,
    "report_on_table": listing_reports.report_on_table,
    "sum_volume_by_index": stock_reports.sum_volume_by_index,
    "max_close_by_index": stock_reports.max_close_by_index,
    "rank_indexes_by_volume": stock_reports.rank_indexes_by_volume,
    "rank_indexes_by_max_close": stock_reports.rank_indexes_by_max_close,
    "batch_row_counts": stream_jobs.batch_row_counts,
    "messages_per_minute_by_topic": stream_jobs.messages_per_minute_by_topic,
    "ingest_lag_per_file": file_topic_queries.ingest_lag_per_file,
    "close_daily_intake": file_topic_queries.close_daily_intake,
    "unbeaten_listings": price_reports.unbeaten_listings,
    "latest_cell_versions": cell_queries.latest_cell_versions,
}

TABLES = ["car_listings", "stocktrades", "listing_messages", "listing_lines", "listing_cells", "listing_file_messages"]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_every_statement_has_a_query():
    assert set(ORACLE_SQL) == set(QUERIES)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    con = duck(path)
    assert rows(QUERIES[name](spark, path)) == duck_rows(con, ORACLE_SQL[name])
