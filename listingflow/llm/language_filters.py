"""Predicts the language of texts with bit-sliced Bloom filters of n-grams.

One Bloom filter per language holds the n-grams (four bytes of lower-cased
text) that are frequent in it.  The filters are stored bit-sliced: a slot has
one bit per language, so a single lookup tells every language whose filter
holds an n-gram.  Counting those bits over a text gives each language's share
of the text's n-grams; what the filter's false positives add to it by chance is
taken off, and the largest share wins.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

#: Odd multipliers of the filters' hash functions.
_HASHES = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B))
UNKNOWN = "und"


def text_grams(text: str) -> np.ndarray:
    """Each run of four bytes of the lower-cased text, as a number."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    if len(data) < 4:
        return data[:0]
    return data[:-3] | data[1:-2] << np.uint32(8) | data[2:-1] << np.uint32(16) | data[3:] << np.uint32(24)


@dataclass
class LanguageFilters:
    """Filters of all languages; ``slots`` has a row of language bits, one byte per eight languages."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray], log_slots: int = 20) -> "LanguageFilters":
        slots = np.zeros((1 << log_slots, (len(grams) + 7) // 8), np.uint8)
        fill = []
        for n, values in enumerate(grams.values()):
            for at in cls._places(values.astype(np.uint32), log_slots):
                slots[at, n // 8] |= np.uint8(1 << n % 8)
            fill.append((slots[:, n // 8] >> np.uint8(n % 8) & np.uint8(1)).mean())
        return cls(list(grams), slots, np.array(fill) ** len(_HASHES))

    @staticmethod
    def _places(grams: np.ndarray, log_slots: int) -> list[np.ndarray]:
        return [grams * h >> np.uint32(32 - log_slots) for h in _HASHES]

    def shares(self, text: str) -> np.ndarray:
        """Each language's share of the text's n-grams, without those expected by chance."""
        grams = text_grams(text)
        if not len(grams):
            return np.zeros(len(self.languages))
        first, second = self._places(grams, len(self.slots).bit_length() - 1)
        counts = []
        for byte in range(self.slots.shape[1]):
            column = self.slots[:, byte]
            seen = np.bincount(column[first] & column[second], minlength=256)
            counts.append(seen @ np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"))
        share = np.concatenate(counts)[:len(self.languages)] / len(grams)
        return np.clip((share - self.chance) / (1 - self.chance), 0, 1)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its part of all languages' shares; ``und`` if no letter is there."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        shares = self.shares(text)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best] / (shares.sum() or 1))


def learn_filters(spark: SparkSession, docs: DataFrame, labelled: Column, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", texts_per_language: int = 1500, grams_per_language: int = 20_000) -> LanguageFilters:
    """Learns filters from the rows of ``docs`` where ``labelled`` holds.

    The fit uses a fixed sample of at most ``texts_per_language`` texts of each
    language (smallest hash of their id first), and each filter takes the
    ``grams_per_language`` n-grams that most of these texts contain.  Rows with
    a null text or language teach nothing.
    """
    @F.pandas_udf("array<bigint>")
    def distinct_grams(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(text_grams(t)).astype(np.int64) for t in texts], dtype=object)

    usable = docs.where(labelled & F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    # a language may hold most rows: the first of each of its 32 parts are found before the first of all
    chosen = usable.select("id", "lang", F.pmod(F.hash("id"), F.lit(32)).alias("part"))
    for parts in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*parts).orderBy(F.xxhash64("id"), "id")
        chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= texts_per_language)
    chosen = chosen.select("id", "lang").distinct()
    grams = (usable.join(F.broadcast(chosen), ["id", "lang"], "left_semi")
             .select("lang", F.explode(distinct_grams("text")).alias("gram")).groupBy("lang", "gram").count())
    most = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    best = grams.withColumn("place", F.row_number().over(most)).where(F.col("place") <= grams_per_language)
    rows = best.groupBy("lang").agg(F.collect_list("gram").alias("grams")).orderBy("lang").collect()
    return LanguageFilters.build({r["lang"]: np.array(r["grams"], np.int64) for r in rows})


def with_language(spark: SparkSession, docs: DataFrame, filters: LanguageFilters, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1).

    A null text, or one without a letter, is ``und`` with score 0, as is any
    text if no language was learned.  Columns of these names are replaced.
    """
    known = spark.sparkContext.broadcast(filters)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([known.value.predict(t) for t in texts], columns=["lang", "score"])

    predict = predict.asNondeterministic()  # else a filter on the language makes Spark predict twice
    found = docs.drop("lang_pred", "lang_score").withColumn("_found", predict(F.col(text_col)))
    return found.withColumns({"lang_pred": F.col("_found.lang"), "lang_score": F.col("_found.score")}).drop("_found")
