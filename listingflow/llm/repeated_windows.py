"""Removes word windows that an earlier document already has.

Comparing every window of ``window_words`` words through a shuffle would move
several times the corpus.  Most windows occur once, so they are ruled out
first: each task counts its windows in a count-min sketch, the sketches are
merged, and only windows whose estimated count is two or more are grouped
exactly.  A sketch never underestimates, so no repeat is lost.

Two things keep sketch and shuffle small:

* Windows are counted by their anchor, the word group inside with the smallest
  hash.  Equal windows have equal anchors and neighbouring windows mostly share
  one, so there are several times fewer anchors than windows to count.
* A task sends each window hash once, with the smallest document id that has it
  there; the task's other documents with the window lose it in any case.  A
  window that a third of all documents share thus costs one entry a task.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from listingflow.session import materialize

_BASE = 0xD6E8FEB86659FD93
_BYTES = np.random.default_rng(20).integers(0, 2**64, 256, np.uint64)
_ROWS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_SMALLEST = -(2**63)


class _Powers:
    """Powers of the hash's base and of its inverse modulo 2**64, as far as a text needs them."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) <= n:
            size = 2 * n
            steps = [np.full(size, b, np.uint64) for b in (_BASE, pow(_BASE, -1, 2**64))]
            for s in steps:
                s[0] = 1
            cls.up, cls.down = (np.multiply.accumulate(s) for s in steps)
        return cls.up, cls.down


class WordText:
    """A text as words (runs without ASCII white space) with hashes of word groups."""

    def __init__(self, text: str | None):
        self.words = text.encode().split() if text else []
        self._sums = None

    def groups(self, size: int) -> np.ndarray:
        """A 64-bit hash of each run of ``size`` words."""
        n = len(self.words)
        if n < size:
            return np.zeros(0, np.uint64)
        if self._sums is None:
            data = np.frombuffer(b" ".join(self.words), np.uint8)
            up, _ = _Powers.upto(len(data) + 1)
            self._sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(_BYTES[data] * up[:len(data)], out=self._sums[1:])
            gaps = np.flatnonzero(data == 0x20)
            self._starts, self._ends = np.append(0, gaps + 1), np.append(gaps, len(data))
        starts, ends = self._starts[:n - size + 1], self._ends[size - 1:]
        out = (self._sums[ends] - self._sums[starts]) * _Powers.down[starts]
        out = (out ^ out >> np.uint64(32)) * _ROWS[0]
        return out ^ out >> np.uint64(29)

    def anchors(self, size: int, group: int) -> np.ndarray:
        """For each window of ``size`` words, the smallest hash of its runs of ``group`` words."""
        hashes = self.groups(group)
        windows = max(0, len(self.words) - size + 1)
        least = hashes[:windows]
        for shift in range(1, size - group + 1):
            least = np.minimum(least, hashes[shift:shift + windows])
        return least


class Sketch:
    """A count-min sketch whose counters stop at two: a bit for "seen" and one for "seen again".

    Every row has 2**log_cells counters, kept in slices that are merged apart.
    """

    SLICE = 1 << 21

    def __init__(self, log_cells: int):
        self.log_cells = log_cells
        self.slice = min(self.SLICE, 1 << log_cells)
        self.slices: dict[int, np.ndarray] = {}

    def cells(self, hashes: np.ndarray, row: int) -> np.ndarray:
        return hashes * _ROWS[row] >> np.uint64(64 - self.log_cells)

    def add(self, hashes: np.ndarray) -> None:
        per_row = (1 << self.log_cells) // self.slice
        for row in range(len(_ROWS)):
            cells = np.sort(self.cells(hashes, row)).astype(np.int64)
            again = cells[1:][cells[1:] == cells[:-1]]
            edges = np.arange(per_row + 1) * self.slice
            at, at_again = np.searchsorted(cells, edges), np.searchsorted(again, edges)
            for s in np.flatnonzero(np.diff(at)).tolist():
                counts = np.zeros((2, self.slice), np.uint8)
                counts[0, cells[at[s]:at[s + 1]] - edges[s]] = 1
                counts[1, again[at_again[s]:at_again[s + 1]] - edges[s]] = 1
                self.merge(row * per_row + s, np.packbits(counts, axis=1))

    def merge(self, key: int, bits: np.ndarray) -> None:
        """Adds a slice of another sketch: seen in both counts as seen again."""
        mine = self.slices.get(key)
        if mine is None:
            self.slices[key] = bits
        else:
            mine[1] |= bits[1] | mine[0] & bits[0]
            mine[0] |= bits[0]


class RepeatFilter:
    """Which hashes a merged sketch estimates at two or more."""

    def __init__(self, log_cells: int, again: dict[int, bytes]):
        self.sketch = Sketch(log_cells)
        size = self.sketch.slice // 8
        per_row = (1 << log_cells) // self.sketch.slice
        self.rows = np.zeros((len(_ROWS), per_row * size), np.uint8)
        for key, packed in again.items():
            row, s = divmod(key, per_row)
            self.rows[row, s * size:(s + 1) * size] = np.frombuffer(packed, np.uint8)

    def maybe_repeated(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for row, bits in enumerate(self.rows):
            cells = self.sketch.cells(hashes, row)
            found &= (bits[cells >> np.uint64(3)] >> (np.uint8(7) - (cells & np.uint64(7)).astype(np.uint8)) & np.uint8(1)).astype(bool)
        return found


def _changes(values: np.ndarray) -> np.ndarray:
    """``values`` without those equal to the one before."""
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def repeat_filter(spark: SparkSession, docs: DataFrame, text_col: str, size: int, group: int,
                  log_cells: int) -> tuple[RepeatFilter, int]:
    """The merged sketch of all windows' anchors, and the number of windows counted."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch, waiting, held, windows = Sketch(log_cells), [], 0, 0
        for batch in batches:
            for text in batch.column(0):
                anchors = WordText(text.as_py()).anchors(size, group)
                windows += len(anchors)
                waiting.append(_changes(anchors))
                held += len(waiting[-1])
                if held > 2_000_000:
                    sketch.add(np.concatenate(waiting))
                    waiting, held = [], 0
        if held:
            sketch.add(np.concatenate(waiting))
        pack = zstandard.ZstdCompressor(level=1).compress
        for key, bits in sketch.slices.items():
            yield pa.RecordBatch.from_pydict({"slice": [key], "bits": [pack(bits.tobytes())], "windows": [windows]})
            windows = 0

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch, windows, key = Sketch(log_cells), 0, 0
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for key, bits, n in zip(*(c.to_pylist() for c in batch.columns)):
                sketch.merge(key, np.frombuffer(unpack(bits), np.uint8).reshape(2, -1).copy())
                windows += n
        yield pa.RecordBatch.from_pydict({"slice": [key], "bits": [sketch.slices[key][1].tobytes()], "windows": [windows]})

    schema = "slice int, bits binary, windows bigint"
    to_schema = lambda f: (lambda batches: (b.cast(_SKETCH) for b in f(batches)))
    merged = docs.select(text_col).mapInArrow(to_schema(count), schema).groupBy("slice").applyInArrow(_streamed(merge), schema)
    rows = merged.collect()  # at most the bits of one sketch, whatever the input
    return RepeatFilter(log_cells, {r["slice"]: bytes(r["bits"]) for r in rows}), sum(r["windows"] for r in rows)


_SKETCH = pa.schema([("slice", pa.int32()), ("bits", pa.binary()), ("windows", pa.int64())])


def _streamed(merge):
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in merge(batches):
            yield batch.cast(_SKETCH)
    return apply


def repeated_hashes(spark: SparkSession, docs: DataFrame, key: Column, text_col: str, size: int, group: int,
                    log_cells: int) -> DataFrame:
    """(doc, hashes): packed hashes of windows that a smaller document id has too.

    A document can have several rows.  Windows that pass the filter are dealt
    by hash into as many buckets as keep each within a task's memory.
    """
    chosen, windows = repeat_filter(spark, docs, text_col, size, group, log_cells)
    buckets = max(64, windows // 2_000_000)
    known = spark.sparkContext.broadcast(chosen)
    packed = pa.schema([("bucket", pa.int32()), ("doc", pa.int64()), ("hashes", pa.binary()), ("docs", pa.binary())])

    def firsts(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Both sorted by hash, then document, and whether an entry is the first of its hash."""
        order = np.lexsort((docs, hashes))
        hashes, docs = hashes[order], docs[order]
        new = np.append(True, hashes[1:] != hashes[:-1])
        return hashes, docs, new

    def later(hashes: np.ndarray, docs: np.ndarray, new: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """Documents with the hashes they share with a smaller one."""
        first = docs[np.flatnonzero(new)[np.cumsum(new) - 1]]
        lose = docs > first
        hashes, docs = hashes[lose], docs[lose]
        order = np.argsort(docs, kind="stable")
        hashes, docs = hashes[order], docs[order]
        at = np.flatnonzero(np.append(True, docs[1:] != docs[:-1])) if len(docs) else []
        for a, b in zip(at, [*at[1:], len(docs)]):
            yield int(docs[a]), hashes[a:b].tobytes()

    def send(waiting: list, ids: list) -> Iterator[pa.RecordBatch]:
        hashes, docs, new = firsts(np.concatenate(waiting), np.repeat(np.array(ids, np.int64), [len(w) for w in waiting]))
        own = list(later(hashes, docs, new))
        if own:
            yield pa.RecordBatch.from_arrays([
                pa.array([-1] * len(own), pa.int32()), pa.array([d for d, _ in own], pa.int64()),
                pa.array([h for _, h in own], pa.binary()), pa.nulls(len(own), pa.binary())], schema=packed)
        hashes, docs = hashes[new], docs[new]
        bucket = (hashes % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        at = np.searchsorted(bucket[order], np.arange(buckets + 1))
        rows = [(b, order[at[b]:at[b + 1]]) for b in range(buckets) if at[b + 1] > at[b]]
        yield pa.RecordBatch.from_arrays([
            pa.array([b for b, _ in rows], pa.int32()), pa.nulls(len(rows), pa.int64()),
            pa.array([hashes[o].tobytes() for _, o in rows], pa.binary()),
            pa.array([docs[o].tobytes() for _, o in rows], pa.binary())], schema=packed)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, ids, held = [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = WordText(text.as_py())
                anchors = words.anchors(size, group)
                found = words.groups(size)[known.value.maybe_repeated(anchors)] if len(anchors) else anchors
                if len(found):
                    waiting.append(np.unique(found))
                    ids.append(doc)
                    held += len(waiting[-1])
                if held > 4_000_000:
                    yield from send(waiting, ids)
                    waiting, ids, held = [], [], 0
        if held:
            yield from send(waiting, ids)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, docs = [], []
        for batch in batches:
            hashes += [np.frombuffer(x, np.uint64) for x in batch.column("hashes").to_pylist()]
            docs += [np.frombuffer(x, np.int64) for x in batch.column("docs").to_pylist()]
        rows = list(later(*firsts(np.concatenate(hashes), np.concatenate(docs))))
        yield pa.RecordBatch.from_arrays([pa.array([d for d, _ in rows], pa.int64()), pa.array([h for _, h in rows], pa.binary())],
                                         names=["doc", "hashes"])

    sent = materialize(spark, docs.select(key.alias("doc"), F.col(text_col)).mapInArrow(
        candidates, "bucket int, doc bigint, hashes binary, docs binary"), "windows")
    across = sent.where("bucket >= 0").select("bucket", "hashes", "docs").groupBy("bucket").applyInArrow(compare, "doc bigint, hashes binary")
    return sent.where("bucket < 0").select("doc", "hashes").unionByName(across)


def drop_repeated_windows(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          window_words: int = 13, anchor_words: int = 8, log_cells: int = 27) -> DataFrame:
    """``docs`` with what is left of each text once repeated windows are gone.

    Adds ``n_words``, ``n_removed`` and ``kept_text``: the words not covered by
    a window that also starts in a document with a smaller (integer) id, joined
    by one space.  Windows are judged on the input.  A null id is the smallest;
    rows with the same id don't take from each other.  Null texts have no
    words.  Columns of these names are replaced.  Windows are compared by a
    64-bit hash: among 10**12 of them, about one in 10**7 is taken for another.
    """
    docs = docs.drop("n_words", "n_removed", "kept_text")
    key = F.coalesce(F.col(id_col).cast("bigint"), F.lit(_SMALLEST))
    lost = repeated_hashes(spark, docs, key, text_col, window_words, min(anchor_words, window_words), log_cells)
    lost = lost.groupBy(F.col("doc").alias("_doc")).agg(F.collect_list("hashes").alias("_lost")).hint("merge")  # can be of any size

    @F.pandas_udf("n_words bigint, n_removed bigint, kept_text string")
    def cut(texts: pd.Series, lost: pd.Series) -> pd.DataFrame:
        rows = []
        for text, hashes in zip(texts, lost):
            words = WordText(text)
            kept = words.words
            if hashes is not None and len(hashes):
                gone = np.isin(words.groups(window_words), np.frombuffer(b"".join(hashes), np.uint64))
                edges = np.zeros(len(kept) + 1, np.int64)
                edges[:len(gone)] += gone
                edges[window_words:window_words + len(gone)] -= gone
                covered = np.cumsum(edges[:-1]) > 0
                kept = [w for w, c in zip(kept, covered.tolist()) if not c]
            rows.append((len(words.words), len(words.words) - len(kept), b" ".join(kept).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])

    joined = docs.withColumn("_key", key).join(lost, F.col("_key") == F.col("_doc"), "left")
    return joined.withColumn("_cut", cut(F.col(text_col), F.col("_lost"))).select(*[F.col(f"`{c}`") for c in docs.columns], "_cut.*")
