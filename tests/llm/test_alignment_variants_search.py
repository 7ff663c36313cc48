"""Token alignment, spelling variants and vector search against brute force, on small made-up rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from listingflow.llm import metric_tree, queries, spelling_variants, token_alignment
from listingflow.llm.merge_encoding import byte_characters
from listingflow.llm.token_alignment import Aligner, Fragment, Tokens

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
ODD_TEXTS = ["", None, " ", "\n", "one", " two  spaces   here ", "line\nline\n\nend \n", "tab\t \there", "a▁b", "emoji 😀 é 中文字 naïve", "it's <|endoftext|> <s> 's",
             "x" * 500, "no break space", "a\r\nb \r\n c", "\x00\x01 z", "trailing "]


def plain_alignment(texts):
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, hash) of each text, token by token."""
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    value = {c: b for b, c in enumerate(byte_characters())}
    found, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(value[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        groups, links = [], []
        if text and b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            ends_a, ends_b = np.cumsum([len(x) for x in bytes_a]), np.cumsum([len(x) for x in bytes_b])
            starts_a, starts_b = ends_a - [len(x) for x in bytes_a], ends_b - [len(x) for x in bytes_b]
            links = [(x, y) for x, s, e in zip(a, starts_a, ends_a) for y, t, f in zip(b, starts_b, ends_b) if s < f and t < e]
            low = 0
            for high in sorted({*ends_a} & {*ends_b}):
                groups.append("|".join(",".join(str(x) for x, e in zip(ids, ends) if low < e <= high) for ids, ends in ((a, ends_a), (b, ends_b))))
                low = high
        else:
            a, b = [], []
        counts.update(links)
        found.append((len(a), len(b), groups, links))
    best = defaultdict(int)
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return [(a, b, len(groups), len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for a, b, groups, links in found]


@pytest.mark.parametrize("chunk_bytes, common_pairs", [(65_536, 1_000_000), (40, 30), (7, 0)])
def test_alignment_equals_plain_version(spark, chunk_bytes, common_pairs):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeéñ,.-1", k=rng.randint(1, 9))) for _ in range(60)]
    texts = ODD_TEXTS + [rng.choice(" \n").join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(25)] + ["one", "one"]
    docs = spark.createDataFrame([(i, t, "r") for i, t in enumerate(texts)], "doc_id long, text string, row string").repartition(3)
    got = token_alignment.align_tokenizers(spark, docs, *FILES, chunk_bytes=chunk_bytes, common_pairs=common_pairs)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == dict(enumerate(plain_alignment(texts)))
    assert token_alignment.align_tokenizers(spark, docs.limit(0), *FILES).count() == 0


def test_repeated_words_are_encoded_once(spark):
    docs = spark.createDataFrame([(i, f"common words and number{i % 7}\ncommon words") for i in range(70)], "doc_id long, text string").coalesce(1)
    pieces, _ = token_alignment.aligned_pieces(spark, docs, *FILES)
    piece, = token_alignment.Piece.read(pieces.toArrow().to_batches())
    assert (len(piece.row), len(piece.words), len(piece.n_a)) == (70, 70 * 6, 3 + 7 + 1)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 4), min_size=1, max_size=30), st.lists(st.integers(1, 4), min_size=1, max_size=30), st.integers(1, 9), st.randoms())
def test_fragments_join_in_any_order(lengths_a, lengths_b, chunk, rng):
    """The groups don't depend on where a text is cut, or on which neighbours are joined first."""
    total = max(sum(lengths_a), sum(lengths_b))
    a, b = (np.array(x + [1] * (total - sum(x))) for x in (lengths_a, lengths_b))  # an id is its token's length
    aligner = Aligner(np.arange(5), np.arange(5))
    ends = sorted({*np.cumsum(a).tolist()} & {*np.cumsum(b).tolist()})
    starts_a, starts_b = np.cumsum(a) - a, np.cumsum(b) - b
    nothing = Tokens(0, 0, a[:0], b[:0])
    parts, closed = [Fragment(nothing, nothing)], []
    for at in range(0, total, chunk):
        inside = [(s >= at) & (s < at + chunk) for s in (starts_a, starts_b)]
        first = [int(s[s >= at].min()) if (s >= at).any() else total for s in (starts_a, starts_b)]
        fragment, more = aligner.fragment(Tokens(*first, a[inside[0]], b[inside[1]]))
        parts.append(fragment)
        closed += more
    while len(parts) > 1:
        i = rng.randrange(len(parts) - 1)
        parts[i:i + 2], more = [(joined := aligner.join(parts[i], parts[i + 1]))[0]], joined[1]
        closed += more
    assert not len(parts[0].head.a) + len(parts[0].head.b) + len(parts[0].tail.a) + len(parts[0].tail.b)
    found = []
    for stretch in sorted(closed, key=lambda c: c.at_a):
        assert stretch.at_a == stretch.at_b == (found[-1] if found else 0)
        found += sorted({*(stretch.at_a + np.cumsum(stretch.a)).tolist()} & {*(stretch.at_b + np.cumsum(stretch.b)).tolist()})
    assert found == ends


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_all_near_words_are_found(spark):
    rng = random.Random(7)
    words = {"".join(rng.choices("abé", k=rng.randint(4, 8))) for _ in range(300)} | {"aaaaaa", "aaaaaaa", "aaaaab", "abababab", "bababab", "straße", "strasse"}
    rows = [(w,) for w in words] + [(None,), ("abc",), ("",)]
    found = {tuple(r) for r in spelling_variants.near_words(spark, spark.createDataFrame(rows, "word string")).collect()}
    assert found == {(a, b) for a in words for b in words if a < b and one_edit(a, b)}


def test_variant_chains_and_ties(spark):
    counts = {"colour": 1000, "colours": 200, "coloursx": 40, "colourz": 200, "colon": 7, "alone!": 9, "colouurs": 39}
    got = spelling_variants.variant_groups(spark, spark.createDataFrame([*counts.items(), (None, 3)], "word string, n long")).collect()
    found = {r.word: tuple(r[1:]) for r in got}
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    forms = {w: min(o, key=lambda x: (-counts[x], x)) for w, o in near.items() if o}
    forms = {w: f for w, f in forms.items() if counts[f] >= 5 * counts[w]}

    def root(word):
        return root(forms[word]) if word in forms else word
    assert found == {w: (forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}
    assert found["coloursx"][1] == "colour"
    assert spelling_variants.variant_groups(spark, spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_are_never_broadcast(spark):
    words = spark.createDataFrame([("colour", 50), ("color", 5), ("colours", 9)], "word string, n long")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        found = {r["word"]: r["root"] for r in spelling_variants.variant_groups(spark, words).collect()}
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert found == {"colour": "colour", "color": "colour", "colours": "colour"}


def test_counted_words(spark):
    rng = random.Random(1)
    words = ["Example", "ÉCOLE-école", "straße", "letters", "tiny", "SEVENTH"]
    texts = [" ".join(rng.choices(words, k=30)) for _ in range(80)] + [None, ""]
    expected = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{i}:{run}".encode())
            expected[run[:h % len(run)] + run[h % len(run) + 1:] if h % 19 == 0 else run] += 1
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.word: r.n for r in queries.counted_words(docs, lost_every=19).collect()}
    assert got == {w: n for w, n in expected.items() if len(w) >= 6 and n >= 5} and len(got) > 4


@pytest.mark.parametrize("tree_size, scale", [(50_000, 1), (40, 1), (40, 2 ** 22)])
def test_search_equals_brute_force(spark, tree_size, scale):
    rng = np.random.default_rng(3)
    centres = rng.integers(-300, 300, (6, 12))
    vectors = [(centres[rng.integers(6)] + rng.integers(-40, 40, 12)) * scale for _ in range(400)] + [centres[0] * scale] * 60 + [np.zeros(12, int)] * 3
    rows = [(i, [float(x) for x in v], "s") for i, v in enumerate(vectors)]
    odd = [(1000, None, "s"), (1100, [1.0, None], "s"), (1200, [float("nan")] * 12, "s"), (1300, [float("inf")] * 12, "s"), (None, [1.0] * 12, "s"), (1400, [5.0 * scale], "s")]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string").repartition(4)
    got = metric_tree.top_k(spark, df, F.col("vec_id") % 20 == 0, k=7, tree_size=tree_size, centres=5, sample=50)
    every = [(i, [int(x) for x in v]) for i, v in enumerate(vectors)] + [(1400, [5 * scale] + [0] * 11)]
    expected = {}
    for i, q in every:
        if i % 20 == 0:
            best = sorted((-sum(x * y for x, y in zip(q, v)), j) for j, v in every if j != i)[:7]
            expected |= {(i, rank + 1): (j, -score) for rank, (score, j) in enumerate(best)}
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in got.collect()} == expected


def test_search_of_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0, 4.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in metric_tree.top_k(spark, df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 11)]
    assert metric_tree.top_k(spark, df.limit(0), F.col("vec_id") == 0).count() == 0
    assert metric_tree.top_k(spark, df, F.lit(False)).count() == 0
