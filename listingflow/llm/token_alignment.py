"""Aligns the tokens of two tokenizers on the same text.

Where a token of both ends at the same byte, the text is cut; between two cuts
lies a *group* of tokens that cover the same bytes.  Two tokens are linked if
their bytes overlap.

Texts are aligned in chunks of a fixed number of bytes, each with the tokens
that start in it.  A chunk gives a fragment: an open head before its first
common end, closed groups, and an open tail after its last.  Joining the tail
of one fragment to the head of the next closes the groups between them, and it
doesn't matter in which order neighbours are joined.  So very long documents
are reduced as a tree, in tasks that hold a few open ends each; closed groups
leave the tree at once.

Both tokenizers start a new token at a space or line break after another
character, so each word of a shorter text is a row of closed groups by itself.
Such texts are held in pieces, as numbers of the piece's distinct words.  Words
are encoded, aligned and looked up once in a piece, however often they occur,
and a text's results are the sums over its words.
"""

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F

from listingflow.llm.merge_encoding import byte_characters
from listingflow.llm.token_counts import PRE_TOKENS
from listingflow.session import materialize

#: Places where both tokenizers surely start a new token.
WORD_STARTS = re.compile(r"(?<=\S)(?=[ \n])")

#: Runs of white space, whose tokens depend on each other, and white space at the end.
WHITE_RUNS = re.compile(r"[ \n](?:\s|\Z)")


@dataclass
class Tokens:
    """Tokens ``a`` and ``b`` of neighbouring places in a text, which start at the bytes ``at_a`` and ``at_b``."""

    at_a: int
    at_b: int
    a: np.ndarray
    b: np.ndarray

    def __add__(self, other: "Tokens") -> "Tokens":
        return Tokens(self.at_a, self.at_b, np.concatenate([self.a, other.a]), np.concatenate([self.b, other.b]))


@dataclass
class Fragment:
    """The open ends of a stretch of text; without a common end inside, all of it is ``head`` and ``tail`` is None."""

    head: Tokens
    tail: Tokens | None


class Aligner:
    """Finds common ends, given the bytes of each token id of both tokenizers."""

    def __init__(self, lengths_a: np.ndarray, lengths_b: np.ndarray):
        self.lengths_a, self.lengths_b = lengths_a, lengths_b

    def fragment(self, tokens: Tokens) -> tuple[Fragment, list[Tokens]]:
        """The open ends of some tokens, and the closed groups between them as one stretch, if any."""
        ends_a = tokens.at_a + np.cumsum(self.lengths_a[tokens.a])
        ends_b = tokens.at_b + np.cumsum(self.lengths_b[tokens.b])
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        if not len(common):
            return Fragment(tokens, None), []
        first, last = common[0], common[-1]
        (a0, a1), (b0, b1) = np.searchsorted(ends_a, [first, last]) + 1, np.searchsorted(ends_b, [first, last]) + 1
        head = Tokens(tokens.at_a, tokens.at_b, tokens.a[:a0], tokens.b[:b0])
        closed = [Tokens(first, first, tokens.a[a0:a1], tokens.b[b0:b1])] if last > first else []
        return Fragment(head, Tokens(last, last, tokens.a[a1:], tokens.b[b1:])), closed

    def join(self, left: Fragment, right: Fragment) -> tuple[Fragment, list[Tokens]]:
        """The fragment of two neighbours, and the groups that close between them."""
        middle, closed = self.fragment((left.head if left.tail is None else left.tail) + right.head)
        head, tail = middle.head, middle.tail
        if left.tail is not None:  # the middle starts at a common end, so what comes before its first one is closed, too
            head = left.head
            if middle.tail is None:
                tail = middle.head
            elif len(middle.head.a):
                closed = [middle.head, *closed]
        if right.tail is not None:
            tail = right.tail
        return Fragment(head, tail), closed

    def groups(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The group of each token, for stretches of closed groups in a row."""
        ends_a, ends_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        return np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)

    def links(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``a`` and ``b`` of all tokens that overlap, for stretches of closed groups in a row."""
        ends_a, ends_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        # each link ends where the first of its two tokens does
        ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")  # merges two sorted runs
        ends = ends[np.diff(ends, prepend=0) > 0]
        return np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)


class WordEncoder:
    """Encodes words with both tokenizers."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self.first = tiktoken.Encoding("bytes", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.space = [self.second.piece_to_id("▁")]

    def reproduces(self, text: str | None) -> bool:
        """Whether the text has tokens: the second tokenizer changes some characters, and the bytes then differ."""
        return bool(text) and self.second.Normalize(text).replace("▁", " ") == " " + text

    def encode_words(self, words: list[str], block: int = 10_000) -> list[np.ndarray]:
        """Both tokenizers' numbers of tokens for each word, and the ids of all words in a row.

        Words that start with no white space have a space before them.
        """
        found = [[np.zeros(0, np.int32)] * 2 + [np.zeros(0, np.uint16)] * 2]
        for start in range(0, len(words), block):
            some = [w if w[0] in " \n" else " " + w for w in words[start:start + block]]
            # the second tokenizer puts a space before each text; at a line break it is one token too many
            others = self.second.encode([w[1:] if w[0] == " " else w for w in some], num_threads=1)
            ids = list(map(self.first, some)), [self.space if w == " " else x if w[0] == " " else x[1:] for w, x in zip(some, others)]
            found.append([*(np.fromiter(map(len, x), np.int32, len(x)) for x in ids), *(np.fromiter(chain.from_iterable(x), np.uint16) for x in ids)])
        return list(map(np.concatenate, zip(*found)))

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Both tokenizers' ids of a space and the text."""
        words = pa.array(WORD_STARTS.split(" " + text)).dictionary_encode()
        n_a, n_b, a, b = self.encode_words(words.dictionary.to_pylist())
        at = words.indices.to_numpy()
        return a[_places(n_a, at)], b[_places(n_b, at)]


def _places(sizes: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Where the values of the chosen runs stand, given the sizes of all runs in a row."""
    n = sizes[chosen]
    return np.arange(n.sum()) + np.repeat((np.cumsum(sizes) - sizes)[chosen] - (np.cumsum(n) - n), n)


def _definitions(bytes_file: str, pieces_file: str) -> tuple[dict[bytes, int], bytes, np.ndarray, np.ndarray]:
    """The byte-level tokens with their ids, the other tokenizer's model, and the bytes of each token of both."""
    with open(bytes_file, encoding="utf-8") as f:
        settings = json.load(f)
    if settings["pre_tokenizer"]["type"] != "ByteLevel" or settings["pre_tokenizer"]["add_prefix_space"] or settings["normalizer"]:
        raise ValueError("a byte-level tokenizer without normalizer or prefix space is needed")
    vocabulary, value = settings["model"]["vocab"], {c: b for b, c in enumerate(byte_characters())}
    # tokens that only stand for themselves, such as an end mark, can't come from merges
    made = {*value, *("".join(m if isinstance(m, list) else m.split(" ")) for m in settings["model"]["merges"])}
    ranks = {bytes(map(value.__getitem__, token)): i for token, i in vocabulary.items() if token in made}
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in settings["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("token ids must follow the order of merges")
    lengths_a = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths_a[list(ranks.values())] = list(map(len, ranks))
    with open(pieces_file, "rb") as f:
        model = f.read()
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    if any(re.search("[^▁]▁|\n", name) for name in names) or max(len(names), len(lengths_a)) > 2 ** 16:
        raise ValueError("tokenizers of at most 65,536 tokens are needed, without spaces or line breaks inside tokens")
    lengths_b = [1 if pieces.is_byte(i) else len(name.replace("▁", " ").encode()) for i, name in enumerate(names)]
    return ranks, model, lengths_a, np.array(lengths_b)


_OPEN = ["part", "at_a", "at_b", "a", "b", "tail_at", "tail_a", "tail_b"]
_STRETCHES = "row bigint, id bigint, whole boolean, part bigint, at_a bigint, at_b bigint, a binary, b binary, tail_at bigint, tail_a binary, tail_b binary"


def _packed(row: int, own, whole: bool, tokens: Tokens, part=None, tail: Tokens | None = None) -> tuple:
    ends = (None, None, None) if tail is None else (int(tail.at_a), tail.a.tobytes(), tail.b.tobytes())
    return (row, own, whole, part, int(tokens.at_a), int(tokens.at_b), tokens.a.tobytes(), tokens.b.tobytes(), *ends)


def _ids(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint16)


@dataclass
class Piece:
    """Stretches of texts that start and end at common ends, as numbers of distinct words, and the ids of these words in a row.

    Of each stretch: the number of its input row, the text's id, whether it is all of its text, the
    byte where it starts, and its number of words.  Of each distinct word: its numbers of tokens.
    """

    row: list[int]
    id: list[int | None]
    whole: list[bool]
    at_a: list[int]
    n_words: list[int]
    words: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    a: np.ndarray
    b: np.ndarray

    def batch(self) -> pa.RecordBatch:
        """The piece as one row."""
        values = [v if isinstance(v, list) else v.tobytes() for v in vars(self).values()]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, _PIECE.types)], schema=_PIECE)

    @classmethod
    def read(cls, batches: Iterator[pa.RecordBatch]) -> "Iterator[Piece]":
        for batch in batches:
            for i in range(len(batch)):
                values = batch.slice(i, 1).to_pylist()[0].values()
                yield cls(*(np.frombuffer(v, t) if t else v for v, t in zip(values, [None] * 5 + [np.int32] * 3 + [np.uint16] * 2)))


_PIECE = pa.schema([("row", pa.list_(pa.int64())), ("id", pa.list_(pa.int64())), ("whole", pa.list_(pa.bool_())), ("at_a", pa.list_(pa.int64())),
                    ("n_words", pa.list_(pa.int64())), *((name, pa.binary()) for name in ("words", "n_a", "n_b", "a", "b"))])
_PIECES = ("row array<bigint>, id array<bigint>, whole array<boolean>, at_a array<bigint>, n_words array<bigint>, "
           "words binary, n_a binary, n_b binary, a binary, b binary")


def _as_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of stretches (row, id, whole, at_a, a, b), each of which counts as a word."""
    for batch in _small(batches, 4, 5):
        a, b = batch.column(4).to_pylist(), batch.column(5).to_pylist()
        n_a, n_b = (np.array([len(x) // 2 for x in packed], np.int32) for packed in (a, b))
        yield Piece(*(c.to_pylist() for c in batch.columns[:4]), [1] * len(batch), np.arange(len(batch), dtype=np.int32), n_a, n_b,
                    _ids(b"".join(a)), _ids(b"".join(b))).batch()


#: Encoders of this Python worker; they outlive a task and serve the next one.
_WORKER: dict[int, WordEncoder] = {}


def aligned_pieces(spark: SparkSession, docs: DataFrame, bytes_file: str, pieces_file: str, id_col: str = "doc_id", text_col: str = "text",
                   chunk_bytes: int = 65_536, fan_in: int = 16, piece_length: int = 4_000_000) -> tuple[DataFrame, Aligner]:
    """Both tokenizers' ids for each text, in rows that hold a ``Piece`` each.

    A piece ends with the text that reaches ``piece_length`` characters.  Texts of ``chunk_bytes`` or more are aligned in chunks.
    Texts without tokens have one empty stretch.
    """
    ranks, model, lengths_a, lengths_b = _definitions(bytes_file, pieces_file)
    aligner, key = Aligner(lengths_a, lengths_b), hash((frozenset(ranks.items()), model))
    known = spark.sparkContext.broadcast((ranks, model))

    def encoder() -> WordEncoder:
        if key not in _WORKER:
            _WORKER.clear()
            _WORKER[key] = WordEncoder(*known.value)
        return _WORKER[key]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def piece() -> pa.RecordBatch:
            # a space belongs to the word after it, and words keep their line break
            split = pc.split_pattern(pc.replace_substring(pa.array([text for *_, text in plain], pa.string()), "\n", " \n"), " ")
            words = pa.concat_arrays([split, pa.array([found for *_, found in others], split.type)])
            coded = words.flatten().dictionary_encode()
            rows, own = ([text[i] for text in plain + others] for i in (0, 1))
            return Piece(rows, own, [True] * len(rows), [0] * len(rows), pc.list_value_length(words).to_pylist(), coded.indices.to_numpy(),
                         *encoder().encode_words(coded.dictionary.to_pylist())).batch()

        plain, others, held = [], [], 0
        for batch in batches:
            for row, own, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                text = text.as_py()
                if not encoder().reproduces(text):
                    others.append((row, own, []))
                elif WHITE_RUNS.search(" " + text):
                    others.append((row, own, WORD_STARTS.split(" " + text)))
                else:
                    plain.append((row, own, text))
                held += len(text or "") + 1
                if held > piece_length:
                    yield piece()
                    plain, others, held = [], [], 0
        if held:
            yield piece()

    def encode_long(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, own, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                text = text.as_py()
                if encoder().reproduces(text):
                    yield _batch(list(_chunks(row, own, Tokens(0, 0, *encoder().encode(text)))))
                else:
                    yield _batch([_packed(row, own, True, Tokens(0, 0, _ids(b""), _ids(b"")))])

    def _chunks(row: int, own, tokens: Tokens) -> Iterator[tuple]:
        """A text's closed groups and open ends, chunk by chunk."""
        starts_a, starts_b = (np.cumsum(n) - n for n in (lengths_a[tokens.a], lengths_b[tokens.b]))
        total = int(lengths_a[tokens.a].sum())
        for part, at in enumerate(range(0, total, chunk_bytes)):
            (a0, a1), (b0, b1) = (np.searchsorted(s, [at, at + chunk_bytes]) for s in (starts_a, starts_b))
            size_a, size_b = (int(s[i]) if i < len(s) else total for s, i in ((starts_a, a0), (starts_b, b0)))
            fragment, closed = aligner.fragment(Tokens(size_a, size_b, tokens.a[a0:a1], tokens.b[b0:b1]))
            if part == 0:  # nothing comes before a text, so its head is closed
                nothing = Tokens(0, 0, tokens.a[:0], tokens.b[:0])
                fragment, more = aligner.join(Fragment(nothing, nothing), fragment)
                closed = more + closed
            yield from (_packed(row, own, False, c) for c in closed)
            yield _packed(row, own, False, fragment.head, part, fragment.tail)

    def _batch(rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(_SCHEMA), _SCHEMA.types)], schema=_SCHEMA)

    def reduce_parts(frame: pd.DataFrame) -> pd.DataFrame:
        """Joins neighbouring fragments of one text."""
        frame = frame.sort_values("part")
        row, own, closed = frame["row"].iloc[0], frame["id"].iloc[0], []

        def join(left: Fragment, right: Fragment) -> Fragment:
            joined, more = aligner.join(left, right)
            closed.extend(more)
            return joined

        whole = reduce(join, (Fragment(Tokens(f.at_a, f.at_b, _ids(f.a), _ids(f.b)),
                                       None if pd.isna(f.tail_at) else Tokens(int(f.tail_at), int(f.tail_at), _ids(f.tail_a), _ids(f.tail_b)))
                              for f in frame.itertuples()))
        rows = [_packed(row, own, False, c) for c in closed] + [_packed(row, own, False, whole.head, frame["part"].iloc[0] // fan_in, whole.tail)]
        return pd.DataFrame(rows, columns=_SCHEMA.names).astype({"tail_at": "Int64", "part": "Int64", "id": "Int64"})

    row, is_long = F.monotonically_increasing_id(), F.coalesce(F.octet_length(text_col) >= chunk_bytes, F.lit(False))
    own = F.col(id_col).cast("bigint").alias("id")
    pieces = materialize(spark, docs.where(~is_long).select(row.alias("row"), own, text_col).mapInArrow(encode, _PIECES), "pieces", compression="zstd")
    stretches = materialize(spark, docs.where(is_long).select((-1 - row).alias("row"), own, text_col).mapInArrow(encode_long, _STRETCHES), "stretches")
    closed = stretches.where("part is null")
    open_ends = stretches.where("part is not null")
    most = open_ends.agg(F.max("part")).first()[0] or 0
    while most:
        step = open_ends.groupBy("row", F.floor(F.col("part") / fan_in)).applyInPandas(reduce_parts, _STRETCHES)
        step = materialize(spark, step, "joined_ends")
        closed, open_ends, most = closed.unionByName(step.where("part is null")), step.where("part is not null"), most // fan_in
    return pieces.unionByName(closed.select("row", "id", "whole", "at_a", "a", "b").mapInArrow(_as_pieces, _PIECES)), aligner


def _small(batches: Iterator[pa.RecordBatch], *columns: int, limit: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Batches cut so that the named binary columns hold about ``limit`` bytes; none is empty."""
    for batch in batches:
        sizes = sum(pc.binary_length(batch.column(c)).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns)
        piece = np.cumsum(sizes) // limit
        starts = np.flatnonzero(np.diff(piece, prepend=-1)) if len(batch) else []
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


_SCHEMA = pa.schema([("row", pa.int64()), ("id", pa.int64()), ("whole", pa.bool_()), ("part", pa.int64()), ("at_a", pa.int64()), ("at_b", pa.int64()),
                     ("a", pa.binary()), ("b", pa.binary()), ("tail_at", pa.int64()), ("tail_a", pa.binary()), ("tail_b", pa.binary())])


def link_counts(pieces: DataFrame, aligner: Aligner) -> DataFrame:
    """(pair, n, is_best): how often two token ids are linked, and whether no other first id is linked to the second one more often.

    ``pair`` is the first id times 65,536 plus the second.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for piece in Piece.read(batches):
            at_a, at_b = aligner.links(piece.a, piece.b)
            times = np.repeat(np.bincount(piece.words, minlength=len(piece.n_a)), piece.n_a)[at_a]
            pairs, at = np.unique(np.concatenate([pairs, piece.a[at_a].astype(np.int64) << 16 | piece.b[at_b]]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([counts, times])).astype(np.int64)
            if len(pairs) > 2_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])
                pairs, counts = pairs[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])

    counted = pieces.mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    counted = materialize(pieces.sparkSession, counted, "link_counts")
    second = F.col("pair") % 65_536
    best = counted.groupBy(second.alias("second")).agg(F.max("n").alias("most"))
    return counted.join(best, second == F.col("second")).select("pair", "n", (F.col("n") == F.col("most")).alias("is_best"))


def _sums(values: np.ndarray, sizes: np.ndarray | list[int]) -> np.ndarray:
    """The sums of runs of values; runs may be empty."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[np.append(0, np.cumsum(sizes, dtype=np.int64))])


def _commonest(counts: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``limit`` most frequent pairs, in order of the pairs, with their counts and whether they are a best one."""
    found = counts.orderBy(F.desc("n"), "pair").limit(limit).toPandas().sort_values("pair")
    return found["pair"].to_numpy(np.int64), found["n"].to_numpy(np.int64), found["is_best"].to_numpy(bool)


def align_tokenizers(spark: SparkSession, docs: DataFrame, bytes_file: str, pieces_file: str, id_col: str = "doc_id", text_col: str = "text",
                     chunk_bytes: int = 65_536, common_pairs: int = 1_000_000) -> DataFrame:
    """How the tokens of a byte-level BPE tokenizer (a) and a sentencepiece model (b) match on each text.

    Both encode a space and the text; strings of special tokens are plain text.
    Returns for each row id_col (an integer), n_a, n_b, n_groups, n_links, n_best (links
    whose pair of ids is the commonest in all texts for the second id, ties
    included), count_sum (how often each link's pair of ids is linked in all
    texts, summed over the links) and groups_sha256, the hash of all groups
    written like ``1,2|7;3|8,9``.  Null and empty texts and those that the
    second tokenizer can't reproduce have no tokens: numbers are 0 and the hash
    is empty.  Repeated rows count each; other columns are not used.

    Counts of the ``common_pairs`` most frequent pairs are sent to all tasks;
    others are looked up in a join.
    """
    pieces, aligner = aligned_pieces(spark, docs, bytes_file, pieces_file, id_col, text_col, chunk_bytes)
    counts = materialize(spark, link_counts(pieces, aligner), "link_totals")
    known = spark.sparkContext.broadcast((aligner, _commonest(counts, common_pairs)))
    texts: list[list[str]] = []

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, (pairs, n, is_best) = known.value
        if not texts:  # each id with the mark that follows it: next token, other tokenizer, next group
            texts.extend([f"{i}{mark}" for i in range(2 ** 16)] for mark in ",|;")
            texts.append(texts[0] + texts[1] + texts[2])
        written = texts[3].__getitem__
        for piece in Piece.read(batches):
            a, b, n_a, n_b, size = piece.a, piece.b, piece.n_a, piece.n_b, len(piece.n_a)
            # all words in a row: each starts and ends at a common end, so they can be aligned as one
            of_a = np.repeat(np.arange(size), n_a)
            group_a, group_b = aligner.groups(a, b)
            last_a, last_b = (np.append(g[1:] != g[:-1], True)[:len(g)] for g in (group_a, group_b))
            n_groups = np.bincount(of_a[last_a], minlength=size)
            at_a, at_b = aligner.links(a, b)
            of_link = of_a[at_a]
            asked = a[at_a].astype(np.int64) << 16 | b[at_b]
            at = np.minimum(np.searchsorted(pairs, asked), max(len(pairs) - 1, 0))
            hit = pairs[at] == asked if len(pairs) else np.zeros(len(asked), bool)
            best = np.bincount(of_link[hit], is_best[at[hit]], size).astype(np.int64)
            total = _sums(n[at[hit]], np.bincount(of_link[hit], minlength=size))
            missed, n_missed = asked[~hit], np.bincount(of_link[~hit], minlength=size)
            # tokens in writing order: a group's first ones, then its second ones
            before_b = np.searchsorted(group_b, group_a)
            before_a = np.searchsorted(group_a, group_b, side="right")
            order = np.zeros(len(a) + len(b), np.int64)
            order[np.arange(len(a)) + before_b] = a + 65_536 * last_a.astype(np.int64)
            order[np.arange(len(b)) + before_a] = b + 131_072 * last_b.astype(np.int64)
            stops = np.cumsum(n_a + n_b).tolist()
            groups_of = ["".join(map(written, order[start:stop].tolist())) for start, stop in zip([0, *stops], stops)].__getitem__
            # from words to texts
            words, ends = piece.words, np.cumsum(piece.n_words).tolist()
            digests, groups = [], []
            for whole, start, stop in zip(piece.whole, [0, *ends], ends):
                text = "".join(map(groups_of, words[start:stop].tolist()))[:-1]
                digests.append(hashlib.sha256(text.encode()).hexdigest() if whole and text else "")
                groups.append(None if whole else text)
            numbers = [_sums(x[words], piece.n_words) for x in (n_a, n_b, n_groups, np.bincount(of_link, minlength=size), best, total)]
            offsets = np.append(0, np.cumsum(_sums(n_missed[words], piece.n_words)))
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, t) for c, t in zip((piece.row, piece.id, piece.whole, piece.at_a), (pa.int64(), pa.int64(), pa.bool_(), pa.int64()))), *map(pa.array, numbers),
                 pa.array(digests), pa.array(groups, pa.string()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(missed[_places(n_missed, words)]))],
                ["row", "id", "whole", "at_a", *_NUMBERS, "digest", "groups", "missed"])

    schema = ("row bigint, id bigint, whole boolean, at_a bigint, " + ", ".join(f"{c} bigint" for c in _NUMBERS)
              + ", digest string, groups string, missed array<bigint>")
    measured = materialize(spark, pieces.mapInArrow(measure, schema), "measured")
    rare = (measured.select("row", F.explode("missed").alias("pair")).join(counts, "pair")
            .groupBy("row").agg(F.count_if("is_best").alias("more_best"), F.sum("n").alias("more_sum")))
    in_order = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at_a", "groups"))), lambda g: g["groups"]), ";")
    joined = measured.where("not whole").groupBy("row").agg(
        F.first("id").alias("id"), *[F.sum(c).alias(c) for c in _NUMBERS], F.sha2(in_order, 256).alias("digest"))
    columns = ["row", "id", *_NUMBERS, "digest"]
    every = measured.where("whole").select(*columns).unionByName(joined.select(*columns)).join(rare, "row", "left")
    return every.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links",
                        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
                        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"), F.col("digest").alias("groups_sha256"))


_NUMBERS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
