"""Finds benchmark texts in training documents by shared word windows.

A benchmark item becomes its windows of ``window_words`` consecutive words
(an item with fewer words is one shorter window).  The hashes of all windows
form a set that is broadcast; each task hashes the windows of its documents,
looks them up, and compares the words of every hit.

The benchmark is handled in blocks of about ``max_block_chars`` characters, so
no broadcast grows with it; documents are scanned once per block.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from listingflow.session import materialize

#: a-z, 0-9 and all bytes of non-ASCII characters stay, A-Z become a-z, others separate words.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_STEP = np.uint64(0x9E3779B97F4A7C15)
_HITS = "array<struct<start:int,words:int,item:string>>"


def normalised_words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z only) runs of letters, digits and non-ASCII characters."""
    return text.encode().translate(_WORD_BYTES).split() if text else []


class WindowSet:
    """Hashed windows of benchmark items, with their words for verification."""

    def __init__(self, items: list[tuple[str, str]], window_words: int):
        self.numbers: dict[bytes, int] = {}
        self.windows: dict[tuple, set[str]] = defaultdict(set)
        for item, text in items:
            words = normalised_words(text)
            ids = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in words)
            size = min(window_words, len(ids))
            for i in range(len(ids) - size + 1 if size else 0):
                self.windows[ids[i:i + size]].add(item)
        by_size = defaultdict(list)
        for window in self.windows:
            by_size[len(window)].append(window)
        self.hashes = {n: np.unique(self._hash(np.array(w, np.uint64).ravel(), n)[::n]) for n, w in by_size.items()}

    @staticmethod
    def _hash(ids: np.ndarray, size: int) -> np.ndarray:
        """The hash of each run of ``size`` word numbers."""
        out = np.zeros(len(ids) - size + 1, np.uint64)
        for j in range(size):
            out = (out ^ ids[j:j + len(out)]) * _STEP
            out ^= out >> np.uint64(29)
        return out

    def find(self, words: list[bytes]) -> list[tuple[int, int, str]]:
        """Every (first word, number of words, item) of a window that occurs."""
        number = self.numbers.get
        ids = np.array([number(w, 0) for w in words], np.uint64)
        found = []
        for size, hashes in self.hashes.items():
            if len(ids) < size:
                continue
            runs = self._hash(ids, size)
            at = np.minimum(np.searchsorted(hashes, runs), len(hashes) - 1)
            for i in np.flatnonzero(hashes[at] == runs).tolist():
                window = tuple(ids[i:i + size].tolist())
                found += [(i, size, item) for item in self.windows.get(window, ())]
        return found


def _blocks(spark: SparkSession, benchmark: DataFrame, item_col: str, text_col: str, max_block_chars: int) -> Iterator[list]:
    """The benchmark's items in lists of bounded size."""
    items = benchmark.where(F.col(text_col).isNotNull()).select(
        F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.col(text_col).alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // max_block_chars
    if blocks > 1:
        items = materialize(spark, items, "benchmark")
    for b in range(blocks):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == b).collect()]


def find_benchmark_windows(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                           item_col: str = "item_id", item_text_col: str = "text", window_words: int = 10,
                           max_block_chars: int = 1_000_000) -> DataFrame:
    """``docs`` with ``n_words`` and ``hits``, the benchmark windows in each text.

    A hit is (start, words, item): the first word, the number of words and the
    item's id as text.  Null texts have no words; null items are ignored and a
    null item id reads as empty text.  Empty tables are fine on either side;
    columns named n_words or hits are replaced.
    """
    docs = docs.drop("n_words", "hits")
    for number, items in enumerate(_blocks(spark, benchmark, item_col, item_text_col, max_block_chars)):
        known = spark.sparkContext.broadcast(items)
        built: list[WindowSet] = []

        @F.arrow_udf(f"struct<n_words:int,hits:{_HITS}>")
        def scan(texts: pa.Array) -> pa.Array:
            if not built:
                built.append(WindowSet(known.value, window_words))
            rows = []
            for text in texts:
                words = normalised_words(text.as_py())
                rows.append({"n_words": len(words), "hits": [
                    {"start": s, "words": n, "item": i} for s, n, i in built[0].find(words)]})
            return pa.array(rows, pa.struct([("n_words", pa.int32()), ("hits", pa.list_(pa.struct(
                [("start", pa.int32()), ("words", pa.int32()), ("item", pa.string())])))]))

        found = docs.withColumn("_found", scan(F.col(text_col)))
        earlier = F.col("hits") if number else F.array().cast(_HITS)
        docs = found.withColumns({"n_words": F.col("_found.n_words"), "hits": F.concat(earlier, F.col("_found.hits"))}).drop("_found")
        if number:
            docs = materialize(spark, docs, "scanned")
    return docs


def drop_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                      window_words: int = 10) -> DataFrame:
    """``docs`` without documents that hold a benchmark window; all columns kept."""
    found = find_benchmark_windows(spark, docs.withColumn("_text", F.col(text_col)).select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "_text"), benchmark, "_text", window_words=window_words)
    return found.where(F.size("hits") == 0).select("doc.*")
