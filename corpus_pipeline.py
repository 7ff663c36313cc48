"""Turns a table of raw documents into token ids for training.

Stages run in the order of STAGES.  Each takes (spark, docs, data_dir) and
works on all documents the stage before has kept; its result is written as
Parquet and read again, so a lost executor never repeats earlier stages.  All
stages but the last return the columns they are given.
"""

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from listingflow.llm import benchmark_overlap, language_filters, line_runs, merge_encoding, simhash_groups
from listingflow.session import materialize
from listingflow.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without any text in a language; a missing ``lang`` is filled with the prediction."""
    filters = language_filters.learn_filters(spark, docs, F.lit(True))
    found = language_filters.with_language(spark, docs, filters).where(F.col("lang_pred") != language_filters.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts later copies of runs of two or more lines and of long lines; all documents stay, some with an empty text."""
    cut = line_runs.drop_repeated_runs(spark, docs, min_lines=2, long_words=50)
    return cut.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group whose fingerprints are within two bits."""
    return simhash_groups.keep_one_per_group(spark, docs, shingle_words=3, max_bits=2).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item."""
    return benchmark_overlap.drop_contaminated(spark, docs, read_table(spark, data_dir, "benchmark"), window_words=10)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packed token ids per document, and the text that they decode to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return merge_encoding.with_round_trip(spark, docs, tokenizer).select(
        "doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
