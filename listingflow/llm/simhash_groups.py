"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A 64-bit fingerprint sums up a text's word shingles: similar texts get
fingerprints that differ in few bits.  To find all fingerprints within
``max_bits`` without comparing all pairs, each is cut into segments.  If two
fingerprints differ in at most ``max_bits`` bits, then one segment differs in
very few, so it is enough to look up, in a table keyed by segment value, every
value in a small Hamming ball around each segment; the complete distance is
then verified.

Copies share a fingerprint, so links are searched between distinct
fingerprints only: a group of a million copies is one entry of the tables.
"""

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from xxhash import xxh64_intdigest

from listingflow.llm.components import connected_components
from listingflow.session import materialize

#: For each byte value, its eight bits as eight one-byte counters.
_LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()


def fingerprint_text(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text, as a signed 64-bit number.

    A-Z count as a-z; words are separated by ASCII white space.  A text with
    fewer words than a shingle is one shingle; one without words has
    fingerprint 0, as has a null text.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    size = min(shingle_words, len(words))
    grams = zip(*(words[i:] for i in range(size)))
    hashes = np.array([xxh64_intdigest(b" ".join(g), 42) for g in grams], dtype=">u8")
    lanes = _LANES[hashes.view(np.uint8).reshape(-1, 8)]
    # one-byte counters hold 255 shingles; sum such blocks first
    blocks = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)
    counts = blocks.view(np.uint8).reshape(len(blocks), 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def with_fingerprint(docs: DataFrame, text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``docs`` with a bigint column ``fingerprint``."""
    @F.pandas_udf("bigint")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_text(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", fingerprint(F.col(text_col)))


def _ball(width: int, radius: int) -> list[int]:
    """All masks of ``width`` bits with at most ``radius`` bits set."""
    return [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(width), n)]


def fingerprint_links(codes: DataFrame, max_bits: int = 2, segments: int = 2) -> DataFrame:
    """Pairs (a, b), a < b, of distinct ``fingerprint`` values within ``max_bits``.

    With ``max_bits = segments * r + s``, two such fingerprints agree within r
    bits in one of the first s + 1 segments or within r - 1 bits in another.
    """
    if 64 % segments:
        raise ValueError("segments must divide 64")
    width = 64 // segments
    radius, rest = divmod(max_bits, segments)

    def places(s: int, masks: list[int]) -> Column:
        """The segment's value under each mask, with the segment's number."""
        value = F.shiftrightunsigned("fingerprint", s * width).bitwiseAND(F.lit((1 << width) - 1 if width < 64 else -1))
        flips = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m).cast("bigint") for m in masks])
        return F.transform(flips, lambda m: F.struct(F.lit(s).alias("segment"), value.bitwiseXOR(m).alias("value")))

    searched = {s: radius if s <= rest else radius - 1 for s in range(segments) if radius or s <= rest}
    tables = [places(s, [0]) for s in searched]
    probes = [places(s, _ball(width, r)) for s, r in searched.items()]
    table = codes.select(F.col("fingerprint").alias("b"), F.inline(F.concat(*tables)))
    probe = codes.select(F.col("fingerprint").alias("a"), F.inline(F.concat(*probes)))
    return (probe.join(table, ["segment", "value"])
            .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_bits: int = 2, segments: int = 2) -> DataFrame:
    """The near-duplicate group of every document.

    Returns (id_col, fingerprint, component_id, group_root, text_key), one row per row of
    ``docs``: component_id is the smallest id reachable over links between
    fingerprints that differ in at most ``max_bits`` bits, the document itself
    included; group_root is the group's smallest fingerprint and text_key a hash
    of the text, which tells rows that share an id apart.  Null ids take part in links but never name a group unless all
    ids of the group are null.  Texts without words are linked to each other.
    An empty table gives an empty result; other columns are not used.
    """
    prints = with_fingerprint(docs.select(F.col(id_col), F.col(text_col)), text_col, shingle_words)
    prints = materialize(spark, prints.select(id_col, "fingerprint", F.xxhash64(text_col).alias("text_key")), "fingerprints")
    codes = materialize(spark, prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "codes")
    found = connected_components(spark, fingerprint_links(codes.select("fingerprint"), max_bits, segments))
    rooted = codes.join(found, codes.fingerprint == found.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    groups = (rooted.select("fingerprint", "root")
              .join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
              .select("fingerprint", "component_id", F.col("root").alias("group_root")))
    return prints.join(groups, "fingerprint").select(id_col, "fingerprint", "component_id", "group_root", "text_key")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of every near-duplicate group, all columns kept.

    The document with the smallest id stays (a null id counts as largest);
    rows that repeat its id stay only if it is the first of them by text hash.
    """
    groups = near_duplicate_groups(spark, docs, id_col, text_col, shingle_words, max_bits)
    first = groups.groupBy("group_root").agg(F.min(F.struct(
        F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.col("text_key").alias("key"))).alias("first"))
    first = materialize(spark, first.select(F.col("first.id").alias("_kept_id"), F.col("first.key").alias("_kept_key")), "kept").hint("merge")
    keyed = docs.withColumn("_text_key", F.xxhash64(text_col))
    kept = keyed.join(first, F.col("_text_key").eqNullSafe(F.col("_kept_key")) & F.col(id_col).eqNullSafe(F.col("_kept_id")), "left_semi")
    return kept.dropDuplicates([id_col, "_text_key"]).drop("_text_key")
