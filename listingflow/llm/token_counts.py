"""Counts the tokens of texts by looking up the lengths of their pre-tokens.

A byte-level BPE tokenizer cuts a text into pre-tokens (words with their
leading space, numbers, punctuation) and encodes each on its own, so a text's
token count is the sum over its pre-tokens.  Two tiers answer for a pre-token:

1. a table of the frequent ones, broadcast to all tasks: those that the
   tokenizer's own vocabulary holds, so its size is bounded by the vocabulary;
2. a cache in each Python worker, filled by encoding what the table misses.

Documents are read once and nothing is shuffled.
"""

import json
import unicodedata

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

#: The pre-token pattern of byte-level BPE tokenizers of this family.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _long_known_characters() -> str:
    """A character class of what Unicode 3.2 had: libraries agree on these characters' classes."""
    known = [unicodedata.ucd_3_2_0.category(chr(c)) != "Cn" and not 0x1C <= c <= 0x1F for c in range(0x10000)] + [False]
    ranges, start = [], None
    for c, k in enumerate(known):
        if k and start is None:
            start = c
        elif not k and start is not None:
            ranges.append(rf"\u{start:04x}-\u{c - 1:04x}")
            start = None
    return "".join(ranges)


class PreTokenLengths(dict):
    """Token counts by pre-token; a miss is encoded and kept, up to ``limit`` misses at a time."""

    def __init__(self, definition: str, frequent: dict[str, int], limit: int = 400_000):
        super().__init__(frequent)
        self.tokenizer = Tokenizer.from_str(definition)
        self.frequent, self.limit = frequent, len(frequent) + limit
        self.split = regex.compile(PRE_TOKENS).findall
        added = [regex.escape(t["content"]) for t in json.loads(definition)["added_tokens"]]
        self.odd = regex.compile("|".join([*added, f"[^{_long_known_characters()}]"])).search

    def encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, pre_token: str) -> int:
        if len(self) >= self.limit:
            self.clear()
            self.update(self.frequent)
        self[pre_token] = n = self.encoded(pre_token)
        return n

    def count(self, text: str | None) -> int:
        """Tokens in a text; one that holds an added token or a rare character is encoded whole."""
        if not text:
            return 0
        if self.odd(text):
            return self.encoded(text)
        return sum(map(self.__getitem__, self.split(text)))


def frequent_lengths(definition: str) -> dict[str, int]:
    """Token counts of the vocabulary's entries that are pre-tokens by themselves."""
    tokenizer = Tokenizer.from_str(definition)
    split = regex.compile(PRE_TOKENS).findall
    texts = [tokenizer.decode([i]) for i in range(tokenizer.get_vocab_size())]
    whole = [t for t in texts if t and "�" not in t and split(t) == [t]]
    return {t: len(e.ids) for t, e in zip(whole, tokenizer.encode_batch(whole, add_special_tokens=False))}


#: Counters of this Python worker, by broadcast; they outlive a task and serve the next one.
_WORKER: dict[int, PreTokenLengths] = {}


def with_token_count(spark: SparkSession, docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``: the length of each text in tokens, without added ones.

    ``tokenizer_file`` is a byte-level BPE definition (JSON) that splits text by
    ``PRE_TOKENS``; only the session's machine reads it.  Null and empty texts
    have 0 tokens; a column named n_tokens is replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        settings = json.load(f)
    settings |= {"truncation": None, "padding": None}
    if settings["pre_tokenizer"]["type"] != "ByteLevel" or settings["pre_tokenizer"]["add_prefix_space"] or settings["normalizer"]:
        raise ValueError("a byte-level tokenizer without normalizer or prefix space is needed")
    definition = json.dumps(settings)
    tables = spark.sparkContext.broadcast((definition, frequent_lengths(definition)))
    key = hash(definition)

    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        if key not in _WORKER:
            _WORKER.clear()
            _WORKER[key] = PreTokenLengths(*tables.value)
        return pd.Series([_WORKER[key].count(t) for t in texts], dtype="int64")

    return docs.withColumn("n_tokens", count(F.col(text_col)))
