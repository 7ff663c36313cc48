"""Plain SQL of what some named queries return, over the input tables
registered as views under their names; each statement sits beside its query
and is collected here by query name."""

from listingflow.plans import cell_queries as C
from listingflow.plans import file_topic_queries as T
from listingflow.plans import listing_reports as R
from listingflow.plans import price_reports as P
from listingflow.plans import stock_reports as S
from listingflow.plans import stream_jobs as J

ORACLE_SQL = {
    "table_row_count": R.TABLE_ROW_COUNT_SQL,
    "count_by_model": R.COUNT_BY_MODEL_SQL,
    "count_by_fuel_type": R.COUNT_BY_FUEL_TYPE_SQL,
    "count_by_transmission": R.COUNT_BY_TRANSMISSION_SQL,
    "count_models_by_year": R.COUNT_MODELS_BY_YEAR_SQL,
    "count_by_model_and_year": R.COUNT_BY_MODEL_AND_YEAR_SQL,
    "premium_count_by_model": R.PREMIUM_COUNT_BY_MODEL_SQL,
    "premium_share_by_model": R.PREMIUM_SHARE_BY_MODEL_SQL,
    "fuel_share_by_model": R.FUEL_SHARE_BY_MODEL_SQL,
    "price_summary_by_model": R.PRICE_SUMMARY_BY_MODEL_SQL,
    "top_priced_per_model": R.TOP_PRICED_PER_MODEL_SQL,
    "top_model_counts": R.TOP_MODEL_COUNTS_SQL,
    "preview_first_rows": R.PREVIEW_FIRST_ROWS_SQL,
    "listings_price_above": R.LISTINGS_PRICE_ABOVE_SQL,
    "g_class_high_mileage": R.G_CLASS_HIGH_MILEAGE_SQL,
    "project_reader_columns": R.ALL_LISTINGS_SQL,
    "create_table_if_absent": R.ALL_LISTINGS_SQL,
    "default_missing_numbers": R.DEFAULT_MISSING_NUMBERS_SQL,
    "model_count_view": R.COUNT_BY_MODEL_SQL,
    "temp_view_sql": R.COUNT_BY_MODEL_SQL,
    "report_on_table": R.REPORT_ON_TABLE_SQL,
    "sum_volume_by_index": S.SUM_VOLUME_BY_INDEX_SQL,
    "max_close_by_index": S.MAX_CLOSE_BY_INDEX_SQL,
    "rank_indexes_by_volume": S.RANK_INDEXES_BY_VOLUME_SQL,
    "rank_indexes_by_max_close": S.RANK_INDEXES_BY_MAX_CLOSE_SQL,
    "batch_row_counts": J.BATCH_ROW_COUNTS_SQL,
    "messages_per_minute_by_topic": J.MESSAGES_PER_MINUTE_BY_TOPIC_SQL,
    "ingest_lag_per_file": T.INGEST_LAG_PER_FILE_SQL,
    "close_daily_intake": T.CLOSE_DAILY_INTAKE_SQL,
    "unbeaten_listings": P.UNBEATEN_LISTINGS_SQL,
    "latest_cell_versions": C.LATEST_CELL_VERSIONS_SQL,
}
