"""Per-key history of accepted records: versions, collisions, change log."""

from pyspark.sql import DataFrame, functions as F

from listingflow.operators.ranges import with_previous
from listingflow.schema import MESSAGE_ID, MESSAGE_ORDER


def key_collisions(accepted: DataFrame) -> DataFrame:
    """Row keys whose distinct accepted records disagree on year, gearbox or fuel.

    Records are first counted per combination of the three, so the distinct
    counts run over a few rows per key.
    """
    attributes = ["year", "transmission", "fuelType"]
    combinations = (accepted.select("rowkey", *MESSAGE_ID, *attributes).dropDuplicates(MESSAGE_ID)
                    .groupBy("rowkey", *attributes).agg(F.count(F.lit(1)).alias("_records")))
    out = combinations.groupBy("rowkey").agg(
        F.sum("_records").alias("versions"),
        F.count_distinct("year").alias("years"),
        F.count_distinct("transmission").alias("transmissions"),
        F.count_distinct("fuelType").alias("fuel_types"))
    return out.where((F.col("years") > 1) | (F.col("transmissions") > 1)
                     | (F.col("fuel_types") > 1))


def key_versions(accepted: DataFrame) -> DataFrame:
    """Distinct accepted records per row key."""
    return (accepted.select("rowkey", *MESSAGE_ID).dropDuplicates(MESSAGE_ID)
            .groupBy("rowkey").agg(F.count(F.lit(1)).alias("versions")))


CHANGE_FIELDS = ["year", "transmission", "fuelType", "tax", "mpg", "engineSize"]


def change_log(accepted: DataFrame, fields=CHANGE_FIELDS, order=MESSAGE_ORDER) -> DataFrame:
    """One row per record and field whose value differs from the key's previous record.

    Values are compared and reported as text (numbers in Java text), so a
    change to or from null counts as a change.
    """
    texts = [F.col(f).cast("string").alias(f) for f in fields]
    rows = with_previous(accepted.select("rowkey", *order, *texts), "rowkey", list(order), list(fields))
    old = F.col("_previous")
    changes = F.array(*[
        F.when(~old[f].eqNullSafe(F.col(f)),
               F.struct(F.lit(f).alias("field"), old[f].alias("old_value"), F.col(f).alias("new_value")))
        for f in fields])
    out = rows.where(old.isNotNull()).withColumn("_c", F.explode(F.filter(changes, lambda x: x.isNotNull())))
    return out.select("rowkey", *MESSAGE_ID, "timestamp", "_c.field", "_c.old_value", "_c.new_value")
