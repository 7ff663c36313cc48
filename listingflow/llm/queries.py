"""The operators applied to the tables of a data folder.

Each function takes (spark, data_dir) and returns one row per document of the
``documents`` table, with digests of long results so that they can be compared.
Tokenizer definitions are read from the folder in the environment variable
TOKENIZER_DIR.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from listingflow.llm import (
    benchmark_overlap, language_filters, line_runs, merge_encoding, metric_tree, personal_data, pitman_yor, quality_votes,
    repeated_windows, simhash_groups, spelling_variants, token_alignment, token_counts,
)
from listingflow.sources.tables import read_table


def _part(parts: int) -> Column:
    """Deals documents into fixed parts by their id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document, by 3-word shingles and 2 bits."""
    groups = simhash_groups.near_duplicate_groups(spark, read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without later copies of runs of two or more lines, and of single lines of 50 or more words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_runs.drop_repeated_runs(spark, docs, min_lines=2, long_words=50)


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, rule votes and the quality verdict of each document."""
    return quality_votes.judge_quality(spark, read_table(spark, data_dir, "documents"), keep=["doc_id"])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document's text stands in benchmark items, and in which."""
    found = benchmark_overlap.find_benchmark_windows(
        spark, read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    hit = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h.start, h.start + h.words - 1))))
    items = F.array_sort(F.array_distinct(F.transform("hits", lambda h: h.item)))
    return (found.select("doc_id", F.col("n_words").cast("bigint").alias("n_words"), F.size(hit).cast("bigint").alias("n_hit"), items.alias("items"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probabilities of all texts; one seventh of the documents is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    scored = pitman_yor.score_texts(spark, docs, _part(7) != 2, spell_unknown=True)
    return scored.withColumn("held_out", _part(7) == 2)


def token_lengths(spark: SparkSession, data_dir: str, max_tokens: int = 1024) -> DataFrame:
    """Bytes and tokens of each text, and whether it exceeds a context of ``max_tokens``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = token_counts.with_token_count(spark, docs, _tokenizer("byte_bpe_50k.json"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > max_tokens).alias("over_limit"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of each text; one quarter of the documents is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    filters = language_filters.learn_filters(spark, docs, _part(4) != 2)
    found = language_filters.with_language(spark, docs.select("doc_id", "text"), filters)
    return found.select("doc_id", (_part(4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document outside 13-word windows that an earlier document has."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cut = repeated_windows.drop_repeated_windows(spark, docs, window_words=13)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each text: counts and places of patterns, and all spans with the tagger's."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.with_personal_data(spark, docs, personal_data.learn_tagger(docs))

    def listed(spans: Column) -> Column:
        order = F.array(*map(F.lit, personal_data.KINDS))
        ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s.start.alias("start"), F.array_position(order, s.kind).alias("kind_no"),
                                                                     s.end.alias("end"), s.kind.alias("kind"))))
        return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("pattern_spans", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed(F.col("pattern_spans")), 256).alias("base_sha256"),
                        listed(F.concat("pattern_spans", "tagger_spans")).alias("spans"))


def encoded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of each text and the text decoded from them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    both = merge_encoding.with_round_trip(spark, docs, _tokenizer("word_bpe_49k.json"))
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match on each text, with counts of linked token ids over all texts."""
    docs = read_table(spark, data_dir, "documents")
    return token_alignment.align_tokenizers(spark, docs, _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))


def counted_words(docs: DataFrame, lost_every: int = 199, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """Words of Latin letters in all texts, with their number of occurrences ``n``.

    Texts from scans and quick typing lose letters.  To have such misspellings
    at a known rate, one in ``lost_every`` pairs of document and word, chosen by
    hash, is counted without one of its letters.
    """
    letters = "[A-Za-z\u00C0-\u00FF]+"
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(letters), F.lit(0))).alias("run")).where(F.length("run") >= least_length)
    lowered = runs.select("doc_id", F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("run"))
    drawn = lowered.select("run", F.crc32(F.concat(F.col("doc_id").cast("string"), F.lit(":"), "run")).alias("h"))
    lost = (F.col("h") % F.length("run")).cast("int")
    shorter = F.concat(F.substring("run", F.lit(1), lost), F.substring("run", lost + 2, F.length("run")))
    words = drawn.select(F.when(F.col("h") % lost_every == 0, shorter).otherwise(F.col("run")).alias("word"))
    return words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near words, usual form and root form of every common word of the documents."""
    return spelling_variants.variant_groups(spark, counted_words(read_table(spark, data_dir, "documents")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others, in steps of 1/1024."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn("embedding", metric_tree.whole_numbers(F.col("embedding")))
    return metric_tree.top_k(spark, vectors, F.col("vec_id") % 100 == 0, k=10)
