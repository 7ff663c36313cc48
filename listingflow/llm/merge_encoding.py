"""Encodes texts by byte-pair merges and decodes token ids again.

Each word is a doubly linked list of symbols.  A priority queue holds the rank
of every neighbouring pair that can merge; the best pair is merged, its new
neighbours are queued, and entries whose pair has changed meanwhile are
skipped when they come up.  Decoding joins the vocabulary's strings.

Ids are packed as little-endian unsigned 32-bit numbers, four bytes a token,
which training jobs can read as an array without parsing.
"""

import json
from functools import lru_cache
from heapq import heapify, heappop, heappush
from unicodedata import normalize

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself, or the next free one from U+0100."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


#: Bits of a queue entry that hold a place in a word.
PLACE_BITS = 32
LAST_PLACE = (1 << PLACE_BITS) - 1


class MergeCodec:
    """Encoder and decoder of one tokenizer definition; the ``cached_words`` words used last are kept encoded."""

    def __init__(self, definition: str, cached_words: int = 300_000):
        settings = json.loads(definition)
        vocab = settings["model"]["vocab"]
        self.suffix = settings["model"]["end_of_word_suffix"]
        self.number = [vocab[c] for c in byte_characters()]
        self.last_number = [vocab[c + self.suffix] for c in byte_characters()]
        merges = settings["model"]["merges"]
        self.rank_of = {(vocab[a], vocab[b]): rank << PLACE_BITS for rank, (a, b) in enumerate(merges)}
        self.merged = [vocab[a + b] for a, b in merges]
        self.added = {t["content"]: t["id"] for t in settings["added_tokens"]}
        numbers = vocab | self.added
        self.names = np.full(max(numbers.values()) + 1, None)
        self.names[list(numbers.values())] = list(numbers)
        self.encode_word = lru_cache(cached_words)(lambda word: np.array(self.merge(word.encode()), "<u4").tobytes())
        pattern = next(p["pattern"]["Regex"] for p in settings["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split = regex.compile(pattern).findall
        self.parts = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")").split

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word."""
        symbols = [self.number[b] for b in word[:-1]] + [self.last_number[word[-1]]]
        end, rank_of = len(symbols), self.rank_of
        # a queue entry is one number, the pair's rank and then its place, as numbers cost less than tuples
        queue = [rank_of[pair] + i for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in rank_of]
        heapify(queue)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        while queue:
            entry = heappop(queue)
            i = entry & LAST_PLACE
            j = after[i]
            if j == end or rank_of.get((symbols[i], symbols[j])) != entry - i:
                continue  # stale: one of the two has merged with another neighbour
            merged = self.merged[entry >> PLACE_BITS]
            symbols[i], symbols[j] = merged, -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (rank := rank_of.get((merged, symbols[k]))) is not None:
                    heappush(queue, rank + i)
            h = before[i]
            if h >= 0 and (rank := rank_of.get((symbols[h], merged))) is not None:
                heappush(queue, rank + h)
        return [s for s in symbols if s >= 0]

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a text; strings of added tokens become those tokens."""
        out = []
        for part in self.parts(text or ""):
            if part in self.added:
                out.append(np.uint32(self.added[part]).tobytes())
            elif part:
                # capital sigma has two small forms; here each character is lowered on its own
                lowered = normalize("NFC", part).replace("Σ", "σ").lower()
                out += map(self.encode_word, self.split(lowered))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The vocabulary strings of packed ids, joined by spaces."""
        return " ".join(self.names[np.frombuffer(ids, "<u4")].tolist())


#: Codecs of this Python worker; they outlive a task and serve the next one.
_WORKER: dict[int, MergeCodec] = {}


def _codec(key: int, definition) -> MergeCodec:
    if key not in _WORKER:
        _WORKER.clear()
        _WORKER[key] = MergeCodec(definition.value)
    return _WORKER[key]


def _definition(spark: SparkSession, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    return hash(definition), spark.sparkContext.broadcast(definition)


def encode_texts(spark: SparkSession, docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with a binary column ``ids``: the packed token ids of each text.

    ``tokenizer_file`` is a BPE definition (JSON) with word ends that lowers
    case and drops white space; only the session's machine reads it.  Null and
    empty texts get no ids; a column named ids is replaced.
    """
    key, definition = _definition(spark, tokenizer_file)

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([_codec(key, definition).encode(t) for t in texts], dtype=object)

    return docs.withColumn("ids", encode(F.col(text_col)))


def decode_ids(spark: SparkSession, tokens: DataFrame, tokenizer_file: str, ids_col: str = "ids") -> DataFrame:
    """``tokens`` with a column ``decoded``: the text of packed ids; null ids give empty text."""
    key, definition = _definition(spark, tokenizer_file)

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([_codec(key, definition).decode(i or b"") for i in ids], dtype=object)

    return tokens.withColumn("decoded", decode(F.col(ids_col)))


def with_round_trip(spark: SparkSession, docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids`` and ``decoded``, as from `encode_texts` and then `decode_ids`.

    Both come from one pass through Python: called one after the other, the
    two functions end up in one plan step that encodes every text twice.
    """
    key, definition = _definition(spark, tokenizer_file)

    @F.arrow_udf("struct<ids:binary,decoded:string>")
    def round_trip(texts: pa.Array) -> pa.Array:
        codec = _codec(key, definition)
        # size lets Arrow take one text at a time, so a batch never stands in memory as Python objects
        ids = pa.array((codec.encode(t.as_py()) for t in texts), pa.binary(), size=len(texts))
        decoded = pa.array((codec.decode(i.as_py()) for i in ids), pa.string(), size=len(texts))
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    both = docs.drop("ids", "decoded").withColumn("_both", round_trip(F.col(text_col)))
    return both.select("*", "_both.ids", "_both.decoded").drop("_both")
