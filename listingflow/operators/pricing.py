"""Learning asking price from a listing's other attributes (Spark ML).

Features come only from model, year, gearbox, mileage, fuel, tax, mpg and
engine size, never from the price or the row key (which holds the price).
Texts are hashed word by word, so there is no limit on how many models there
are, and dirty spellings ("C Class, Coupe" and " c class") share what was
learnt.  A missing number is a word of its own, so no row is dropped.  The
label is the log of the price, so errors are relative, and the loss grows
only linearly with an outlier.
"""

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, functions as F

# Accented letters folded to plain ones when normalising model names.
ACCENTED = "áàâäãåéèêëíìîïóòôöõúùûüçñ"
PLAIN = "aaaaaaeeeeiiiiooooouuuucn"

NUMERIC = ["mileage", "tax", "mpg", "engineSize"]
HASHED_WORDS = 1 << 14


def plain_text(text: str) -> Column:
    """Lower-case text without accents, every run of other characters one space."""
    folded = F.translate(F.lower(F.col(text)), ACCENTED, PLAIN)
    return F.coalesce(F.trim(F.regexp_replace(folded, r"[^\p{L}\p{N}]+", " ")), F.lit(""))


def price_features(df: DataFrame) -> DataFrame:
    """Add the feature columns used by the price model: ``words`` and one column per number."""
    model = plain_text("model")
    words = [F.transform(F.split(model, " "), lambda w: F.concat(F.lit("word "), w)),
             F.array(F.concat(F.lit("model "), model))]
    words += [F.array(F.concat(F.lit(f"{c} "), plain_text(c))) for c in ("year", "transmission", "fuelType")]
    words += [F.when(F.col(c).isNull(), F.array(F.lit(f"no {c}"))).otherwise(F.array().cast("array<string>")) for c in NUMERIC]
    # the logarithm keeps a mistyped number from ruling the prediction
    numbers = [F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))).alias(f"log_{c}") for c in NUMERIC]
    roots = [F.sqrt(F.greatest(F.coalesce(F.col("mileage"), F.lit(0.0)), F.lit(0.0))).alias("root_mileage")]
    return df.select("*", F.concat(*words).alias("words"), *numbers, *roots)


def evaluation_rows(rowkey="rowkey") -> Column:
    """Rows held out for evaluation: CRC-32 of the UTF-8 row key divisible by 5."""
    return (F.crc32(F.encode(F.col(rowkey), "UTF-8")) % 5) == 0


def price_pipeline() -> Pipeline:
    hashed = HashingTF(inputCol="words", outputCol="hashed", numFeatures=HASHED_WORDS, binary=True)
    assembler = VectorAssembler(inputCols=["hashed", "root_mileage"] + [f"log_{c}" for c in NUMERIC], outputCol="features")
    line = LinearRegression(featuresCol="features", labelCol="log_price", loss="huber", regParam=0.001, maxIter=60)
    return Pipeline(stages=[hashed, assembler, line])


def predict_prices(listings: DataFrame) -> DataFrame:
    """rowkey and predicted_price for every listing.

    Trains on rows with a positive price that are not evaluation rows, then
    scores every row.
    """
    feats = price_features(listings)
    train = (feats.where((F.col("price") > 0) & (F.col("price") < float("inf")) & ~evaluation_rows())
             .withColumn("log_price", F.log(F.col("price").cast("double"))))
    scored = price_pipeline().fit(train).transform(feats)
    return scored.select("rowkey", F.exp(F.col("prediction")).alias("predicted_price"))
