"""The training-text operators against plain versions of the same definitions, on small made-up texts."""

import itertools
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from listingflow.llm import (
    benchmark_overlap, components, language_filters, line_runs, merge_encoding, personal_data, pitman_yor, quality_votes,
    repeated_windows, simhash_groups, token_counts,
)

SCHEMA = "doc_id long, text string, rank string"  # rank: an extra column whose name the operators use inside


def corpus(seed=1, n=60):
    """Made-up texts with exact and near copies, shared passages and lines, and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(80)]
    line = lambda: " ".join(rng.choices(words, k=rng.randint(3, 15)))
    shared = [line() for _ in range(5)]
    texts = ["\n".join([line() for _ in range(rng.randint(1, 5))] + (shared[1:4] if rng.random() < 0.4 else [])) for _ in range(n)]
    texts += texts[:6] + [texts[0] + " " + words[0], "", None, " \n\t", "one", "x " * 3000, words[1].upper() + " Ünï"]
    return [(i, t, "r") for i, t in enumerate(texts)]


def rows_of(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (3, 2), (3, 2)]
    found = {r.node: r.root for r in components.connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)}


@pytest.mark.parametrize("max_bits, segments", [(2, 2), (3, 4), (1, 2)])
def test_links_within_a_few_bits_are_all_found(spark, max_bits, segments):
    rng = random.Random(3)
    codes = {rng.getrandbits(64) - 2**63 for _ in range(40)}
    codes |= {c ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for c in codes for _ in range(3)}
    found = {tuple(r) for r in simhash_groups.fingerprint_links(spark.createDataFrame([(c,) for c in codes], "fingerprint long"), max_bits, segments).collect()}
    assert found == {(a, b) for a in codes for b in codes if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits}


def test_near_duplicates_keep_one_of_each_group(spark, docs, empty):
    groups = rows_of(simhash_groups.near_duplicate_groups(spark, docs), "fingerprint", "component_id")
    assert len(groups) == docs.count()
    assert all(groups[60 + i] == groups[i] for i in range(6))
    assert groups[67][0] == groups[68][0] == groups[69][0] == 0  # no words: linked to each other
    kept = simhash_groups.keep_one_per_group(spark, docs.union(docs.limit(5)), shingle_words=3)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c in groups.values()})
    assert simhash_groups.keep_one_per_group(spark, empty).count() == 0


@pytest.mark.parametrize("min_lines", [1, 2, 3, 5])
def test_later_copies_of_line_runs_go(spark, docs, empty, min_lines):
    lines = {i: [l for l in (t or "").split("\n") if words_of(l)] for i, t, _ in corpus()}
    seen, gone = set(), {i: set() for i in lines}
    for i, ls in sorted(lines.items()):
        for a in range(len(ls) - min_lines + 1):
            run = tuple(ls[a:a + min_lines])
            gone[i] |= set(range(a, a + min_lines)) if run in seen else set()
            seen.add(run)
    expected = {i: (t if not gone[i] else "\n".join(l for n, l in enumerate(lines[i]) if n not in gone[i]), len(lines[i]), len(gone[i]))
                for i, t, _ in corpus()}
    assert rows_of(line_runs.drop_repeated_runs(spark, docs, min_lines=min_lines), "text", "n_lines", "n_removed_lines") == expected
    assert line_runs.drop_repeated_runs(spark, empty, min_lines=min_lines).count() == 0


def test_later_copies_of_a_long_line_go(spark):
    long, short = (" ".join(f"w{i}" for i in range(n)) for n in (50, 49))
    texts = [f"a\n{long}\nb", f"c\n \t{short}  \nd", f"e\n{long}\nf", f"g\n \t{short}  \nh", long, short, f"i\n{long}\n{long}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = rows_of(line_runs.drop_repeated_runs(spark, docs, min_lines=2, long_words=50), "text", "n_removed_lines")
    assert found == {i: (t, 0) for i, t in enumerate(texts)} | {2: ("e\nf", 1), 4: ("", 1), 6: ("i", 2)}


def test_overlapping_copies_of_a_run(spark):
    docs = spark.createDataFrame([(1, "a\na\na"), (2, "b\na\na\nc")], "doc_id long, text string")
    assert rows_of(line_runs.drop_repeated_runs(spark, docs, min_lines=2), "text") == {1: ("a",), 2: ("b\nc",)}


def test_quality_measures_and_verdict(spark, docs, empty):
    found = {r.doc_id: r for r in quality_votes.judge_quality(spark, docs, keep=["doc_id"]).collect()}
    for i, text, _ in corpus():
        words = words_of(text)
        windows = Counter(tuple(words[a:a + 8]) for a in range(len(words) - 7))
        covered = {b for a in range(len(words) - 7) if windows[tuple(words[a:a + 8])] > 1 for b in range(a, a + 8)}
        assert (found[i].n_words, found[i].word_chars, found[i].n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert found[i].base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    assert quality_votes.judge_quality(spark, empty).count() == 0


def test_votes_separate_junk_without_labels(spark):
    votes = [((1, 1, 1), 900), ((-1, 1, 1), 60), ((1, -1, 0), 40)]
    kinds = quality_votes.estimate_kinds(votes, ["a", "b", "c"])
    patterns = spark.createDataFrame([v for v, _ in votes], "a int, b int, c int")
    assert [r.good > 0.5 for r in patterns.select("a", "b", quality_votes.posterior(kinds).alias("good")).orderBy("a", "b").collect()] == [False, False, True]


def test_benchmark_windows(spark, docs, empty):
    texts = {i: t for i, t, _ in corpus()}
    items = [("q1", re.sub("[a-z]", lambda m: m[0].upper(), " ".join(words_of(texts[3])[:12]))), ("q2", "one"), ("q3", "not in any text at all"), ("q4", None), (None, "")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    words = {i: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for i, t in texts.items()}
    windows = {(tuple(words[3][a:a + 10]), "q1") for a in range(min(12, len(words[3])) - 9)} | {(("one",), "q2")}
    expected = {i: {(a, len(w), item) for w, item in windows for a in range(len(ws)) if tuple(ws[a:a + len(w)]) == w} for i, ws in words.items()}
    for size in (1_000_000, 20):  # one block, and several
        found = benchmark_overlap.find_benchmark_windows(spark, docs, benchmark, max_block_chars=size).collect()
        assert {r.doc_id: {tuple(h) for h in r.hits} for r in found} == expected
    kept = benchmark_overlap.drop_contaminated(spark, docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, h in expected.items() if not h}
    assert benchmark_overlap.find_benchmark_windows(spark, docs, benchmark.limit(0)).where("size(hits) > 0").count() == 0


@pytest.mark.parametrize("size", [3, 13])
def test_repeated_windows_go(spark, docs, empty, size):
    words = {i: words_of(t) for i, t, _ in corpus()}
    first = {}
    for i, ws in sorted(words.items()):
        for a in range(len(ws) - size + 1):
            first.setdefault(tuple(ws[a:a + size]), i)
    expected = {}
    for i, ws in words.items():
        gone = {b for a in range(len(ws) - size + 1) if first[tuple(ws[a:a + size])] < i for b in range(a, a + size)}
        expected[i] = len(ws), len(gone), " ".join(w for n, w in enumerate(ws) if n not in gone)
    cut = repeated_windows.drop_repeated_windows(spark, docs, window_words=size, log_cells=12)
    assert rows_of(cut, "n_words", "n_removed", "kept_text") == expected
    assert repeated_windows.drop_repeated_windows(spark, empty, log_cells=12).count() == 0


#: Made up to hold what tokenizers treat in special ways.
ODD_TEXTS = ["", None, "It's 42 o'clock,  don't\n\n\tyou?  ", "ΣΑΣ Straße ÉÉ naïve ½ ١٢", "a<|endoftext|>b <|startoftext|>", "日本語 🙂🙂 x y z", "x" * 3000]


def test_tokens_equal_the_tokenizer_library(spark):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    texts = ODD_TEXTS + [t for _, t, _ in corpus()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    counted = rows_of(token_counts.with_token_count(spark, docs, f"{folder}/byte_bpe_50k.json"), "n_tokens")
    assert counted == {i: (len(library.encode(t or "").ids),) for i, t in enumerate(texts)}
    library = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    encoded = merge_encoding.encode_texts(spark, docs, f"{folder}/word_bpe_49k.json")
    found = rows_of(merge_encoding.decode_ids(spark, encoded, f"{folder}/word_bpe_49k.json"), "ids", "decoded")
    assert rows_of(merge_encoding.with_round_trip(spark, docs, f"{folder}/word_bpe_49k.json"), "ids", "decoded") == found
    for i, t in enumerate(texts):
        ids = library.encode(t or "", add_special_tokens=False).ids
        assert (bytes(found[i][0]), found[i][1]) == (b"".join(x.to_bytes(4, "little") for x in ids), library.decode(ids, skip_special_tokens=False)), t


def test_words_of_a_large_vocabulary_are_merged_once():
    with open(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as f:
        codec = merge_encoding.MergeCodec(f.read())
    merged, merge = [], codec.merge
    codec.merge = lambda word: merged.append(word) or merge(word)
    text = " ".join(map("".join, itertools.product("abcdefghijklmnopqrst", repeat=4)))
    assert codec.encode(text) == codec.encode(text)
    assert len(merged) == len(set(merged)) == 20 ** 4


def test_language_filters(spark):
    kinds = {"aa": "kalo mira tonu seko", "bb": "schwer über grün zeit"}
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(kinds[l].split(), k=30)), l) for i in range(60) for l in [rng.choice(list(kinds))]]
    docs = spark.createDataFrame(rows + [(90, None, "aa"), (91, "12 ++", None), (92, "", "bb")], "doc_id long, text string, lang string")
    filters = language_filters.learn_filters(spark, docs, F.col("doc_id") < 30)
    found = rows_of(language_filters.with_language(spark, docs, filters), "lang_pred")
    assert all(found[i] == (l,) for i, _, l in rows) and {found[i] for i in (90, 91, 92)} == {("und",)}


def test_language_model_counts_and_held_out_text(spark, docs):
    scored = {r.doc_id: r for r in pitman_yor.score_texts(spark, docs.union(docs.where("doc_id = 2")), F.col("doc_id") % 5 != 2, piece_tokens=500).collect()}
    counts = Counter(w for i, t, _ in corpus() for w in [*words_of((t or "").lower()), ""] for _ in range(0 if i % 5 == 2 else 1))
    for i, text, _ in corpus()[:60]:
        words = [*words_of(text), ""]
        assert (scored[i].n_tokens, scored[i].n_known) == (len(words), sum(counts[w] > 0 for w in words))
        assert scored[i].score < 0 and scored[i].train_tokens == sum(counts.values())
    chances = pitman_yor.learn_words(spark, spark.createDataFrame([(b"ab", 5), (b"b", 1), (b"", 3), (b"new", 0)], "word binary, customers long"))[0]
    assert abs(sum(10 ** r.score for r in chances.collect()) - 1) < 1e-6  # known words and the unknown class


def test_language_model_looks_at_the_word_before(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["red apple", "green pear", "blue plum"]) for _ in range(10)) for _ in range(80)]
    texts += ["red apple green pear blue plum", "apple red pear green plum blue", "red apple aplep", "red apple zzqxzzqxzz"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = rows_of(pitman_yor.score_texts(spark, docs, F.col("doc_id") < 80, spell_unknown=True), "score")
    assert scores[80][0] > scores[81][0] + 2  # the same words in another order
    assert scores[82][0] > scores[83][0]  # unseen words by their spelling


def test_chances_of_all_texts_sum_to_one(spark):
    """The chances of texts of up to two words give those of all longer ones, as the model looks one word back."""
    words = ["a", "b", "c", "new"]  # training has no "new", which stands for all unseen words
    asked = ["", *words, *(f"{u} {v}" for u in words for v in words)]
    texts = ["a b a c", "a b b", "c a b", "b", "a b a b", "a b " * 40, "c c c a"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(asked + texts)], "doc_id long, text string").repartition(3)
    found = rows_of(pitman_yor.score_texts(spark, docs, F.col("doc_id") >= len(asked), piece_tokens=30), "score")
    none, *rest = (10 ** found[i][0] for i in range(len(asked)))
    one, two = np.array(rest[:4]), np.array(rest[4:]).reshape(4, 4)
    longer = np.linalg.solve(np.eye(4) - two / one, one)  # sum of the chances of all texts of one or more words
    assert abs(none + longer.sum() - 1) < 1e-6


def test_pairs_of_words_are_seated_in_blocks():
    """Many pairs take little memory besides the result, and find the tables that they would find all at once."""
    rng = np.random.default_rng(3)
    keys = np.sort(rng.integers(0, 2 ** 63, 2000).astype(np.uint64))
    piece = pitman_yor._Piece({"keys": pitman_yor._pack(np.diff(keys, prepend=np.uint64(0))), "tokens": pitman_yor._pack(rng.integers(0, 2000, 400_000, np.int32))})
    customers, parent, room = rng.integers(0, 60, len(piece.pairs)), rng.random(2000) / 2000, rng.random(2000) * 900 + 1
    tracemalloc.start()
    tables = pitman_yor._pair_tables(piece, customers, parent, room, 0.7, 2)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 50 * len(customers)  # bytes; all at once take three times as many
    for sample, found in enumerate(tables):
        whole = pitman_yor.seat(customers, np.minimum(customers, 1), parent[piece.pair_word], room[piece.pair_before],
                                0.7, pitman_yor.keyed_draw(piece.pairs, sample), alone=8)
        assert (found == whole).all()


def test_language_model_without_rows_or_training(spark, docs, empty):
    assert pitman_yor.score_texts(spark, empty, F.lit(True)).count() == 0
    unlearned = pitman_yor.score_texts(spark, docs.where("doc_id < 3 or text is null"), F.lit(None).cast("boolean"), spell_unknown=True).collect()
    assert len(unlearned) == 4 and all(r.n_known == 0 and r.train_tokens == 0 and -1e9 < r.score < 0 for r in unlearned)


#: Invented personal data.
PERSONAL = ["mail ann.b@mail.example.org now", "call +1 (555) 010-9999 or 10.0.0.1 and 1.2.3.400", "card 4111 1111 1111 1111, not 4111111111111112", "a@b 1.2.3 +12", None, ""]


def test_personal_data_patterns_and_tagger(spark):
    spans = [personal_data.pattern_spans(t) for t in PERSONAL]
    assert [[s[0] for s in x] for x in spans] == [["email"], ["phone", "ip"], ["card"], [], [], []]
    rng = random.Random(9)
    number = lambda: f"+{rng.randint(1, 9)} ({rng.randint(100, 999)}) {rng.randint(100, 999)}-{rng.randint(1000, 9999)}"
    texts = [f"{' '.join(rng.choices(['tell', 'us', 'about', 'it'], k=5))} {number() if i % 2 else rng.randint(1, 99)} and more" for i in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    tagger = personal_data.learn_tagger(docs)
    unseen = [f"please tell {number()[1:]} and more" for _ in range(20)]  # without the plus sign the patterns need
    found = personal_data.find_spans(tagger, unseen + [None])
    assert sum(any(s[0] == "phone" for s in added) for _, added in found) >= 15


def test_words_are_split_at_ascii_white_space_only():
    texts = [None, "", " \n", " One\t\x0btwo\r\n", "\u00c9T\u00c9\u00a0a\x1cB \x00"]
    assert pitman_yor.tokens(pa.array(texts)).to_pylist() == [[""], [""], [""], ["one", "two", ""], ["\u00c9t\u00c9\u00a0a\x1cb", "\x00", ""]]


def test_keys_that_differ_in_their_last_bits_are_put_in_order():
    keys = np.random.default_rng(3).permutation(np.arange(2 ** 63, 2 ** 63 + 5000, dtype=np.uint64))
    for some in (keys, keys << np.uint64(40), np.repeat(keys, 2), keys[:0]):
        assert (some[pitman_yor._order(some)] == np.sort(some)).all()
