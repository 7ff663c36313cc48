"""Reports over the keyed listing table (``car_listings``)."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from listingflow.functions import composite_row_key
from listingflow.operators import reports as R
from listingflow.schema import TABLE_COLUMNS
from listingflow.sources import read_table, with_number_defaults

PREMIUM_PRICE = 50000.0
HIGH_MILEAGE_MODEL = "G Class"
HIGH_MILEAGE = 100000.0


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "car_listings")


def table_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings currently stored (0 for an empty table)."""
    return listings(spark, data_dir).agg(F.count(F.lit(1)).alias("number"))


def count_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per exact model text."""
    return R.count_by(listings(spark, data_dir), "model")


def count_by_fuel_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per exact fuel type text."""
    return R.count_by(listings(spark, data_dir), "fuelType")


def count_by_transmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per exact gearbox text."""
    return R.count_by(listings(spark, data_dir), "transmission")


def count_models_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with a model, per registration year."""
    return R.count_non_null_by(listings(spark, data_dir), "year", "model")


def count_by_model_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per (model, year)."""
    return R.count_by(listings(spark, data_dir), "model", "year")


def premium_count_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, listings priced strictly above 50,000."""
    return R.premium_count_by_model(listings(spark, data_dir), PREMIUM_PRICE)


def premium_share_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the share of listings priced strictly above 50,000."""
    return R.premium_share_by_model(listings(spark, data_dir), PREMIUM_PRICE)


def fuel_share_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per (model, fuel type) and their share of the model."""
    return R.share_within(listings(spark, data_dir), "model", "fuelType")


def price_summary_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, lowest, highest and mean asking price per model."""
    return R.price_summary_by_model(listings(spark, data_dir))


def top_priced_per_model(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most expensive listings of every model."""
    order = [F.col("price").desc_nulls_last(), F.col("rowkey").asc()]
    return R.top_k_per_group(listings(spark, data_dir).select("model", "rowkey", "price"),
                             "model", k, order, ["model", "rank", "rowkey", "price"])


def top_model_counts(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` models with the most listings (ties by model text)."""
    counts = R.count_by(listings(spark, data_dir), "model")
    return R.top_n(counts, n, F.col("number").desc(), F.col("model").asc())


def preview_first_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` listings in row-key order (the store's scan order)."""
    return R.top_n(listings(spark, data_dir).select(*TABLE_COLUMNS), n, F.col("rowkey").asc())


def listings_price_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """All listings priced strictly above 50,000."""
    return R.price_above(listings(spark, data_dir), PREMIUM_PRICE)


def g_class_high_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """All G Class listings with more than 100,000 miles."""
    return R.model_mileage_above(listings(spark, data_dir), HIGH_MILEAGE_MODEL, HIGH_MILEAGE)


def project_columns(df: DataFrame, names) -> DataFrame:
    """Select ``names`` whatever their case; the output keeps the stored names."""
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(by_lower[n.lower()]).alias(by_lower[n.lower()]) for n in names])


def project_reader_columns(spark: SparkSession, data_dir: str,
                           names=("ROWKEY", "Model", "year", "PRICE", "transmission",
                                  "Mileage", "fueltype", "tax", "MPG", "enginesize")) -> DataFrame:
    """The ten reader columns in order, names resolved without regard to case."""
    return project_columns(listings(spark, data_dir), names)


def default_missing_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null numbers become zero of the same type; everything else unchanged."""
    return with_number_defaults(listings(spark, data_dir).select(*TABLE_COLUMNS))


def composite_row_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each row key from model, price and mileage; flag mismatches."""
    df = with_number_defaults(listings(spark, data_dir).select("rowkey", "model", "price", "mileage"))
    built = composite_row_key()
    return df.select("rowkey", built.alias("built_key"),
                     F.coalesce(built == F.col("rowkey"), F.lit(False)).alias("matches"))


def report_on_table(spark: SparkSession, data_dir: str, view: str = "listings") -> DataFrame:
    """Row count, a five-row preview, and models ranked by total asking price.

    Scans the table, names it as a session view and runs the report as SQL.
    The count and preview are printed; the ranking is returned.
    """
    listings(spark, data_dir).createOrReplaceTempView(view)
    number = spark.sql(f"SELECT count(*) AS number FROM {view}").first()["number"]
    print(f"Listings stored: {number}")
    spark.sql(f"SELECT * FROM {view} ORDER BY rowkey LIMIT 5").show(truncate=False)
    totals = spark.sql(f"SELECT model, sum(CAST(price AS DOUBLE)) AS total_price "
                       f"FROM {view} GROUP BY model")
    return R.rank_groups(totals, "total_price", "model")


def run_sql(spark: SparkSession, df: DataFrame, sql_text: str, view: str = "listings") -> DataFrame:
    """Name ``df`` as session view ``view`` and run ``sql_text`` against it."""
    df.createOrReplaceTempView(view)
    return spark.sql(sql_text)


MODEL_COUNT_SQL = "SELECT model, count(*) AS number FROM listings GROUP BY model"


def temp_view_sql(spark: SparkSession, data_dir: str, sql_text: str = MODEL_COUNT_SQL) -> DataFrame:
    """The current listings as session view ``listings``, queried with ``sql_text``."""
    return run_sql(spark, listings(spark, data_dir), sql_text)


def predict_listing_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """A learnt asking price for every listing (held-out rows never trained on)."""
    from listingflow.operators.pricing import predict_prices
    return predict_prices(listings(spark, data_dir))


def approx_price_quantiles_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th-percentile price per model, with a bounded rank error."""
    from listingflow.operators.sketches import quantiles_by
    return quantiles_by(listings(spark, data_dir), "model", "price", [0.5, 0.9],
                        ["p50", "p90"], "float")


def rows_to_json_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing as the JSON body the producer sends."""
    from listingflow.operators.messages import rows_to_json_messages as pack
    return pack(listings(spark, data_dir))


def keyed_messages(spark: SparkSession, data_dir: str, sink: str = None) -> DataFrame:
    """Each listing as a message keyed by its row key, written to a folder sink.

    Returns the messages as written.  With a broker the same rows go to
    ``df.write.format("kafka")``, which hashes the key to pick the partition.
    """
    from listingflow.operators.messages import keyed_messages as pack
    from listingflow.session import new_run_dir
    sink = sink or new_run_dir(spark, "keyed_messages")
    pack(listings(spark, data_dir)).write.parquet(sink)
    return spark.read.parquet(sink)


# Plain SQL of what the reports above return, over table ``car_listings``.
TABLE_ROW_COUNT_SQL = "SELECT count(*) AS number FROM car_listings"
COUNT_BY_MODEL_SQL = "SELECT model, count(*) AS number FROM car_listings GROUP BY model"
COUNT_BY_FUEL_TYPE_SQL = "SELECT fuelType, count(*) AS number FROM car_listings GROUP BY fuelType"
COUNT_BY_TRANSMISSION_SQL = (
    "SELECT transmission, count(*) AS number FROM car_listings GROUP BY transmission")
COUNT_MODELS_BY_YEAR_SQL = "SELECT year, count(model) AS number FROM car_listings GROUP BY year"
COUNT_BY_MODEL_AND_YEAR_SQL = (
    "SELECT model, year, count(*) AS number FROM car_listings GROUP BY model, year")
PREMIUM_COUNT_BY_MODEL_SQL = (
    "SELECT model, count(*) AS number FROM car_listings WHERE price > 50000 GROUP BY model")
PREMIUM_SHARE_BY_MODEL_SQL = """
SELECT model, count(*) AS number,
       count(CASE WHEN price > 50000 THEN 1 END) AS premium,
       count(CASE WHEN price > 50000 THEN 1 END) / count(*) AS share
FROM car_listings GROUP BY model"""
FUEL_SHARE_BY_MODEL_SQL = """
SELECT model, fuelType, count(*) AS number,
       count(*) / sum(count(*)) OVER (PARTITION BY model) AS share
FROM car_listings GROUP BY model, fuelType"""
PRICE_SUMMARY_BY_MODEL_SQL = """
SELECT model, count(*) AS number, min(price) AS min_price, max(price) AS max_price,
       avg(CAST(price AS DOUBLE)) AS avg_price
FROM car_listings GROUP BY model"""
TOP_PRICED_PER_MODEL_SQL = """
SELECT model, rank, rowkey, price FROM (
  SELECT model, rowkey, price,
         row_number() OVER (PARTITION BY model ORDER BY price DESC NULLS LAST, rowkey) AS rank
  FROM car_listings) ranked
WHERE rank <= 3"""
TOP_MODEL_COUNTS_SQL = """
SELECT model, count(*) AS number FROM car_listings GROUP BY model
ORDER BY number DESC, model LIMIT 5"""
TEN_COLUMNS = "rowkey, model, year, price, transmission, mileage, fuelType, tax, mpg, engineSize"
PREVIEW_FIRST_ROWS_SQL = f"SELECT {TEN_COLUMNS} FROM car_listings ORDER BY rowkey LIMIT 5"
LISTINGS_PRICE_ABOVE_SQL = f"SELECT {TEN_COLUMNS} FROM car_listings WHERE price > 50000"
G_CLASS_HIGH_MILEAGE_SQL = (
    f"SELECT {TEN_COLUMNS} FROM car_listings WHERE model = 'G Class' AND mileage > 100000")
ALL_LISTINGS_SQL = f"SELECT {TEN_COLUMNS} FROM car_listings"
DEFAULT_MISSING_NUMBERS_SQL = """
SELECT rowkey, model, year, coalesce(price, CAST(0 AS FLOAT)) AS price, transmission,
       coalesce(mileage, CAST(0 AS DOUBLE)) AS mileage, fuelType,
       coalesce(tax, CAST(0 AS DOUBLE)) AS tax, coalesce(mpg, CAST(0 AS FLOAT)) AS mpg,
       coalesce(engineSize, CAST(0 AS FLOAT)) AS engineSize
FROM car_listings"""
REPORT_ON_TABLE_SQL = """
SELECT model, total_price,
       row_number() OVER (ORDER BY total_price DESC NULLS LAST, model) AS rank
FROM (SELECT model, sum(CAST(price AS DOUBLE)) AS total_price
      FROM car_listings GROUP BY model) totals"""
