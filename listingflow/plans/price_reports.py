"""Reports on asking prices and the model names that they are grouped by.

Rows whose price isn't finite and above 0 are left out: 0 stands for a missing
price.  Prices are stored as float32 and calculated with as doubles.
"""

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from listingflow.sources.messages import decode_messages
from listingflow.sources.tables import read_table


def _priced(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_table(spark, data_dir, "car_listings").withColumn("price", F.col("price").cast("double"))
    return rows.where((F.col("price") > 0) & (F.col("price") < float("inf")))


def price_against_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's price against the median of its model and registration year."""
    rows = _priced(spark, data_dir).select("rowkey", "model", "year", "price")
    groups = rows.groupBy("model", "year").agg(F.count("*").alias("comparables"), F.median("price").alias("median_price"))
    same = F.col("r.model").eqNullSafe(F.col("g.model")) & F.col("r.year").eqNullSafe(F.col("g.year"))
    return rows.alias("r").join(groups.alias("g"), same).select(
        "rowkey", "comparables", "median_price", (F.col("price") / F.col("median_price")).alias("ratio"))


def unbeaten_listings(spark: SparkSession, data_dir: str, parts: int = 64) -> DataFrame:
    """Listings that no other of the same model beats on price, mileage and year together.

    A listing is beaten if a different offer comes before it by price, mileage
    and later year and has no more miles.  This is first settled among
    listings of one model and year, in ``parts`` parts so that a common model
    is spread, then among those left; few remain for each model.
    """
    rows = read_table(spark, data_dir, "car_listings").select("rowkey", "model", "year", "price", "mileage")
    rows = rows.where("price > 0 and mileage > 0 and price < float('inf') and mileage < double('inf')").where(F.col("year").rlike(r"^[0-9]{4}\z"))
    offer = ["model", "year", "price", "mileage"]

    def unbeaten(offers: DataFrame, *group) -> DataFrame:
        before = Window.partitionBy("model", *group).orderBy("price", "mileage", F.desc("year")).rowsBetween(Window.unboundedPreceding, -1)
        least = offers.withColumn("least", F.min("mileage").over(before))
        return least.where("least is null or mileage < least").drop("least")

    left = unbeaten(unbeaten(rows.select(*offer).distinct(), "year", F.pmod(F.hash("price", "mileage"), F.lit(parts))), "year")
    # an offer competes in its own year and in all earlier ones that its model has
    years = left.groupBy("model").agg(F.collect_set("year").alias("years"))
    rivals = left.join(years, "model").withColumn("against", F.explode(F.filter("years", lambda y: y <= F.col("year")))).drop("years")
    best = unbeaten(rivals, "against").where("against = year").select(*offer)
    return rows.join(best, offer, "left_semi").select("rowkey", *offer)


def depreciation_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of its price that each model keeps per year of age.

    The slope of a straight line through the logarithm of price by year;
    models with one registration year only have none and are absent.
    """
    rows = _priced(spark, data_dir).where(F.col("year").rlike(r"^[0-9]{4}\z")).select(
        "model", F.log("price").alias("log_price"), (F.col("year").cast("double") - 2000).alias("year"))
    fits = rows.groupBy("model").agg(F.count("*").alias("listings"), F.min("year").alias("first"), F.max("year").alias("last"),
                                     F.regr_slope("log_price", "year").alias("slope"))
    return fits.where("first < last").select("model", "listings", F.exp(-F.col("slope")).alias("kept_per_year"))


def price_history_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean asking price per model, registration year and week, and its trend since their first week.

    A listing counts once a week, however often it was sent.
    """
    accepted = decode_messages(read_table(spark, data_dir, "listing_messages")).where("reason is null")
    price = F.col("price").cast("double")
    week = F.date_trunc("week", "timestamp").cast("date")
    listings = (accepted.where((price > 0) & (price < float("inf")))
                .groupBy("model", "year", week.alias("week_start"), "rowkey").agg(F.max(price).alias("price")))
    weeks = listings.groupBy("model", "year", "week_start").agg(F.count("*").alias("listings"), F.avg("price").alias("avg_price"))
    first = F.first("avg_price").over(Window.partitionBy("model", "year").orderBy("week_start"))
    return weeks.withColumn("trend", F.col("avg_price") / first)


def standard_model_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent spelling for every spelling of a model name.

    Spellings that differ only in case or white space name the same model.
    """
    counts = read_table(spark, data_dir, "car_listings").groupBy("model").agg(F.count("*").alias("listings"))
    spaced = F.regexp_replace(F.lower("model"), r"\p{IsWhite_Space}+", " ")
    best = F.min(F.struct(-F.col("listings"), "model")).over(Window.partitionBy(F.trim(spaced)))
    return counts.select("model", best["model"].alias("standard"), "listings")

UNBEATEN_LISTINGS_SQL = """
WITH offers AS (
  SELECT rowkey, model, year, price, mileage FROM car_listings
  WHERE price > 0 AND mileage > 0 AND isfinite(price) AND isfinite(mileage) AND regexp_full_match(year, '[0-9]{4}'))
SELECT * FROM offers o WHERE NOT EXISTS (
  SELECT 1 FROM offers b WHERE b.model = o.model AND b.price <= o.price AND b.mileage <= o.mileage AND b.year >= o.year
    AND (b.price < o.price OR b.mileage < o.mileage OR b.year > o.year))"""
