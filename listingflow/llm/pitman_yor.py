"""Scores texts with a hierarchical Pitman-Yor language model.

Words are the dishes of the restaurants.  Each previous word has one, whose
customers are the training tokens after it; whoever opens a new table there
is a customer of the parent, one restaurant without context.  Whoever opens a
table in that one draws the word from its own parent, a spelling model, which
itself is a hierarchy of restaurants: one for each context of up to three
characters, whose parent is the context without its oldest character.  So a
word never seen before still has the probability of its spelling, and a rare
word profits from common syllables.

Seating is sampled by Gibbs: given the rest, each word's customers are seated
anew (in the tasks, word by word), and the tables they open become the words
the parent restaurants seat in turn.  Word probabilities are averaged over
the samples.

The corpus is held as pieces of about a million tokens, in which each token is
the number of a word.  A piece asks once for the counts of its pairs of words,
as sorted hashes, and gets them back in the same order, so a pair takes about
six bytes on its way.  The seating of a pair after that is drawn from the hash of the
pair: all pieces that hold it find the same tables without asking again.  Counts
and tables are kept for each pair of a piece, not for each token.

Only the spelling model is sent to all tasks; with 40 character classes and
three characters of context it has a fixed size of 10 MB, whatever the corpus.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from listingflow.session import materialize, new_run_dir, remove_folder

#: Character classes: the 38 commonest bytes, one for all others, and the end of a word.
CLASSES, OTHER, END = 40, 38, 39

#: Packed numbers have few different bytes, which this codec makes the most of.
PACKED = {"compression": "zstd"}

#: (places of the dishes, customers seated before, customers in the group, chance of a new table) -> new tables.
Draw = Callable[[np.ndarray, int, np.ndarray, np.ndarray], np.ndarray]


def seat(customers: np.ndarray, tables: np.ndarray, parent: np.ndarray, room: np.ndarray, discount: float, draw: Draw,
         alone: int = 50) -> np.ndarray:
    """Seats the customers of each dish anew and returns its number of tables.

    ``parent`` is the dish's probability in the parent restaurant and ``room``
    the strength plus discounted tables of its restaurant, ``tables`` the
    dish's present ones, which leave first.  A customer opens a table with
    weight (room x parent) against the customers already seated less the
    discount per table.  The first ``alone`` customers come one by one, later ones
    in groups of one in ``alone`` of those seated, within which the weights stay fixed.
    """
    weight = np.maximum(room - discount * tables, discount) * parent
    out = np.minimum(customers, 1).astype(np.float64)
    active, seated = np.flatnonzero(customers > 1), 1
    total, opened, base, share = (x[active] for x in (customers, out, weight, parent))
    while len(active):
        group = np.minimum(max(1, seated // alone), total - seated)
        w = base + discount * opened * share
        opened += draw(active, seated, group.astype(np.int64), w / (w + seated - discount * opened))
        seated += max(1, seated // alone)
        more = total > seated
        if not more.all():
            out[active] = opened
            active, total, opened, base, share = (x[more] for x in (active, total, opened, base, share))
    return out


def random_draw(rng: np.random.Generator) -> Draw:
    return lambda at, seated, n, chance: rng.binomial(n, chance)


def keyed_draw(keys: np.ndarray, sample: int) -> Draw:
    """Draws that depend only on each dish's key and the sample, so that every task draws the same.

    A group of several customers opens as many tables as expected, rounded up or down by chance.
    """
    def draw(at: np.ndarray, seated: int, n: np.ndarray, chance: np.ndarray) -> np.ndarray:
        x = keys[at] + np.uint64((seated * 0x9E3779B97F4A7C15 + sample * 0xD1B54A32D192ED03) % 2 ** 64)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):  # the mixing steps of SplitMix64
            x ^= x >> np.uint64(shift)
            x *= np.uint64(factor)
        x ^= x >> np.uint64(31)
        return np.floor(n * chance + (x >> np.uint64(11)) * 2.0 ** -53)
    return draw


@dataclass
class Spelling:
    """Probabilities of the next character class after three others."""

    classes: np.ndarray
    share: np.ndarray
    next: np.ndarray

    @classmethod
    def flat(cls, byte_counts: np.ndarray) -> "Spelling":
        order = np.argsort(-byte_counts, kind="stable")
        classes = np.full(256, OTHER, np.uint32)
        classes[order[:OTHER]] = np.arange(OTHER)
        share = np.ones(256)
        share[order[OTHER:]] = 1 / len(order[OTHER:])
        return cls(classes, np.log(share), np.full(CLASSES ** 4, 1 / CLASSES, np.float32))

    def cells(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For all words' characters and ends: context and next class, the word, and the byte's share of its class."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        stops = np.cumsum(lengths + 4)
        chars = np.full(int(stops[-1]) if len(words) else 0, END, np.uint32)
        share = np.zeros(len(chars))
        inside = np.ones(len(chars), bool)
        for back in range(1, 5):
            inside[stops - lengths - 1 - back] = False  # three marks before a word
        inside[stops - 1] = True
        own = inside.copy()
        own[stops - 1] = False
        chars[own], share[own] = self.classes[data], self.share[data]
        keys = chars.copy()
        for back in range(1, 4):
            keys[back:] += chars[:-back] * np.uint32(CLASSES ** back)
        return keys[inside], np.repeat(np.arange(len(words)), lengths + 1), share[inside]

    def log_chance(self, words: list[bytes]) -> np.ndarray:
        """The natural logarithm of each word's probability."""
        keys, word, share = self.cells(words)
        return np.bincount(word, np.log(self.next[keys]) + share, len(words))

    def learn(self, cells: np.ndarray, counts: np.ndarray, rng: np.random.Generator, discount: float = 0.5,
              strength: float = 1.0, sweeps: int = 5, burn_in: int = 3) -> None:
        """Samples the seating of characters and keeps the averaged predictions.

        ``cells`` are context and next class as one number in base ``CLASSES``.
        """
        keys = {3: cells.astype(np.int64)}
        for n in (2, 1, 0):
            keys[n] = np.unique(keys[n + 1] % CLASSES ** (n + 1))
        customers = {3: counts.astype(np.float64)}
        tables = {3: customers[3].clip(max=1)}
        total = np.zeros(CLASSES ** 4, np.float32)

        def pass_up(n: int) -> None:
            """The tables of longer contexts are the customers of their parents."""
            at = np.searchsorted(keys[n], keys[n + 1] % CLASSES ** (n + 1))
            customers[n] = np.bincount(at, tables[n + 1], len(keys[n]))

        for n in (2, 1, 0):
            pass_up(n)
            tables[n] = customers[n].clip(max=1)
        for sweep in range(sweeps):
            parents, rooms = [np.full(1, 1 / CLASSES, np.float32)], []
            for n in range(4):
                size, context = CLASSES ** n, keys[n] // CLASSES
                rooms.append(strength + discount * np.bincount(context, tables[n], size))
                if n == 3 and sweep < burn_in:
                    break  # nothing is seated below the longest contexts
                guests = strength + np.bincount(context, customers[n], size)
                # row: context, column: next class; the oldest character changes slowest
                chance = np.tile(parents[n], CLASSES ** (n + 1) // len(parents[n])).reshape(size, CLASSES)
                chance *= (rooms[n] / guests).astype(np.float32)[:, None]
                chance = chance.ravel()
                chance[keys[n]] += ((customers[n] - discount * tables[n]) / guests[context]).astype(np.float32)
                parents.append(chance)
            if sweep >= burn_in:
                total += parents[4]
            for n in (3, 2, 1, 0):
                if n < 3:
                    pass_up(n)
                parent = parents[n][keys[n] % len(parents[n])]
                tables[n] = seat(customers[n], np.minimum(tables[n], customers[n]), parent, rooms[n][keys[n] // CLASSES], discount, random_draw(rng))
        self.next = total / (sweeps - burn_in)


def tokens(texts: pa.Array) -> pa.ListArray:
    """Lower-cased (A-Z) words of each text between ASCII white space, then one end."""
    lowered = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    # white space at the end of a text is followed by an empty word
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(lowered, ""), "", pc.binary_join_element_wise(lowered, "", " ")))


def _pack(values: np.ndarray) -> bytes:
    """The first bytes of all values, then the second ones and so on: equal bytes stand together and compress."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _steps(keys: np.ndarray) -> np.ndarray:
    """Sorted keys as differences, which have fewer bytes."""
    return np.diff(keys, prepend=np.uint64(0))


def _keys(steps: bytes) -> np.ndarray:
    return np.cumsum(_unpack(steps, np.uint64), dtype=np.uint64)


def _cuts(keys: np.ndarray, parts: int) -> tuple[np.ndarray, list[slice]]:
    """Which of ``parts`` ranges sorted keys fall in, and where."""
    part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    return part[starts], [slice(a, b) for a, b in zip(starts, [*starts[1:], len(keys)])]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


_PIECE = pa.schema([("piece", pa.int64()), ("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("learn", pa.list_(pa.bool_())),
                    ("words", pa.binary()), ("customers", pa.binary()), ("keys", pa.binary()), ("tokens", pa.binary())])


def number_words(docs: DataFrame, training: Column, id_col: str, text_col: str, piece_tokens: int = 1_000_000) -> DataFrame:
    """The corpus in pieces, one a row, which end with the text that reaches ``piece_tokens``.

    Of each text: its id, number of tokens and whether training has it.  Of all
    words in the piece, packed and in order of their hashes: the words (one a
    line), their training tokens and their hashes (``keys``).  ``tokens`` are
    packed numbers of words.  Write the result before use, as pieces are
    numbered by task.
    """
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def piece() -> pa.RecordBatch:
            ids, learn = ([v for some in held for v in some[i].to_pylist()] for i in (0, 1))
            lengths = np.concatenate([pc.list_value_length(some[2]) for some in held])
            numbered = pa.concat_arrays([some[2].flatten() for some in held]).dictionary_encode()
            words = numbered.dictionary.cast(pa.binary()).to_pylist()
            keys = np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in words), np.uint64, len(words))
            order = np.argsort(keys, kind="stable")
            place = np.empty(len(words), np.int32)
            place[order] = np.arange(len(words))
            found = place[numbered.indices.to_numpy()]
            customers = np.bincount(found[np.repeat(learn, lengths)], minlength=len(words)).astype(np.int64)
            row = [(TaskContext.get().partitionId() << 32) + sent, ids, lengths, learn, b"\n".join(map(words.__getitem__, order.tolist())),
                   _pack(customers), _pack(_steps(keys[order])), _pack(found)]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _PIECE.types)], schema=_PIECE)

        sent, size, held = 0, 0, []
        for batch in batches:
            for start in range(0, len(batch), 20):
                doc, text, learned = batch.slice(start, 20).columns
                words = tokens(text)
                while len(words):
                    sizes = size + np.cumsum(pc.list_value_length(words), dtype=np.int64)
                    stop = min(int(np.searchsorted(sizes, piece_tokens)) + 1, len(words))
                    held.append((doc[:stop], learned[:stop], words[:stop]))
                    doc, learned, words, size = doc[stop:], learned[stop:], words[stop:], int(sizes[stop - 1])
                    if size >= piece_tokens:
                        yield piece()
                        sent, size, held = sent + 1, 0, []
        if held:
            yield piece()

    rows = docs.select(F.col(id_col).cast("bigint"), F.col(text_col), F.coalesce(training, F.lit(False)))
    return rows.mapInArrow(number, "piece bigint, ids array<bigint>, lengths array<bigint>, learn array<boolean>, "
                                   "words binary, customers binary, keys binary, tokens binary")


def _order(keys: np.ndarray) -> np.ndarray:
    """The places of keys in ascending order.

    Numbers are sorted several times faster than their places are found, so places are
    sorted along in the last bits of the keys.  Few keys are equal but for these bits.
    """
    places = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (np.sort(keys & ~places | np.arange(len(keys), dtype=np.uint64)) & places).view(np.int64)
    in_order = keys[order]
    return order if (in_order[1:] >= in_order[:-1]).all() else np.argsort(keys, kind="stable")


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, the place of each key among them, and where one of each stands."""
    order = _order(keys)
    keys = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    at = np.empty(len(keys), np.int32)
    at[order] = np.cumsum(new, dtype=np.int32) - np.int32(1)
    return keys[new], at, order[new]


class _Piece:
    """One row of the table of pieces: its pairs of words in the order of their keys, and the place of each token's pair."""

    def __init__(self, row: dict):
        self.keys, self.word = _keys(row["keys"]), _unpack(row["tokens"], np.int32)
        before = np.roll(self.word, 1)  # each text closes with an end, also the last
        hashes = self.keys[before]
        self.pairs, self.at, token = _distinct((hashes << np.uint64(1) | hashes >> np.uint64(63)) ^ self.keys[self.word])
        self.pair_before, self.pair_word = before[token], self.word[token]


def count_words(pieces: DataFrame, parts: int) -> DataFrame:
    """(word, key, part, seen): training tokens per word; words of other texts have 0.  ``part`` is the range of the key."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words, n = row["words"].split(b"\n"), _unpack(row["customers"], np.int64)
            part, cuts = _cuts(_keys(row["keys"]), parts)
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array([b"\n".join(words[c]) for c in cuts], pa.binary()),
                                              pa.array([_pack(n[c]) for c in cuts], pa.binary())], ["part", "words", "n"])

    def add(sent: pa.Table) -> pa.Table:
        words = pa.concat_arrays([pa.array(w.split(b"\n"), pa.binary()) for w in sent["words"].to_pylist()])
        n = np.concatenate([_unpack(x, np.int64) for x in sent["n"].to_pylist()])
        found = pa.table({"word": words, "n": n}).group_by("word").aggregate([("n", "sum")])
        keys = np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in found["word"].to_pylist()), np.uint64, len(found))
        return pa.table({"word": found["word"], "key": keys.view(np.int64), "part": np.full(len(found), sent["part"][0].as_py()), "seen": found["n_sum"]})

    sent = pieces.select("words", "customers", "keys").mapInArrow(send, "part bigint, words binary, n binary")
    return sent.groupBy("part").applyInArrow(add, "word binary, key bigint, part bigint, seen bigint")


def count_pairs(spark: SparkSession, pieces: DataFrame, parts: int) -> DataFrame:
    """For each piece, how often training has each of its pairs of words, in parts by range of their keys.

    The answers are twice the counts.  One of the pieces that hold a pair in
    training gets one more: sums over all pieces take the pair there.
    ``once`` and ``twice`` add up to the numbers of pairs that occur once and twice.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            piece = _Piece(row)
            pairs, learn = piece.pairs, np.repeat(np.array(row["learn"], bool), row["lengths"])
            n = np.bincount(piece.at[learn], minlength=len(pairs)).astype(np.int32)
            part, cuts = _cuts(pairs, parts)
            yield pa.RecordBatch.from_arrays([
                pa.array(part), pa.array([row["piece"]] * len(cuts), pa.int64()), pa.array([_pack(_steps(pairs[c])) for c in cuts], pa.binary()),
                pa.array([_pack(n[c]) for c in cuts], pa.binary())], ["part", "piece", "steps", "n"])

    def answer(asked: pa.Table) -> pa.Table:
        keys = [_keys(k) for k in asked["steps"].to_pylist()]
        pairs, at, _ = _distinct(np.concatenate(keys))
        own = np.concatenate([_unpack(x, np.int32) for x in asked["n"].to_pylist()])
        n, answers, owner = np.bincount(at, own, len(pairs)).astype(np.int64), np.flatnonzero(own), np.zeros(len(pairs), np.int64)
        owner[at[answers]] = answers
        found = 2 * n[at]
        found[owner[n > 0]] += 1
        found = np.split(found, np.cumsum([len(k) for k in keys])[:-1])
        once, twice = ([int((n == times).sum())] + [0] * (len(keys) - 1) for times in (1, 2))
        return pa.table({"piece": asked["piece"], "part": asked["part"], "found": pa.array(map(_pack, found), pa.binary()),
                         "once": pa.array(once, pa.int64()), "twice": pa.array(twice, pa.int64())})

    asked = pieces.select("piece", "lengths", "learn", "keys", "tokens").mapInArrow(ask, "part bigint, piece bigint, steps binary, n binary")
    return materialize(spark, asked.groupBy("part").applyInArrow(answer, "piece bigint, part bigint, found binary, once bigint, twice bigint"), "pair_counts", **PACKED)


def _write_pieces(spark: SparkSession, pieces: DataFrame) -> DataFrame:
    """Writes pieces in buckets, so that they stay where they are when their answers are brought to them."""
    path, buckets = new_run_dir(spark, "pieces"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = "pieces_" + path.rsplit("-", 1)[1]
    pieces.write.bucketBy(buckets, "piece").options(**PACKED).option("path", path).saveAsTable(name)
    written = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the files stay
    return written


def _remove(spark: SparkSession, *tables: DataFrame) -> None:
    """Removes written tables of this run that nothing reads any more."""
    for folder in {file.rsplit("/", 1)[0] for table in tables for file in table.inputFiles()}:
        remove_folder(spark, folder)


def _sampled(spark: SparkSession, words: DataFrame, spelling: Spelling, state: dict, seed: int) -> DataFrame:
    """Adds each word's probability in the present state, then seats its customers anew."""
    known = spark.sparkContext.broadcast(spelling)

    def sample(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if not len(f):
                continue
            spelled = known.value.log_chance(f["word"].tolist())
            rng = np.random.default_rng([seed, xxhash.xxh32_intdigest(f["word"].iloc[0])])
            room = state["strength"] + state["discount"] * state["tables"]
            customers, tables = f["customers"].to_numpy(), f["tables"].to_numpy()
            with np.errstate(divide="ignore"):
                seated = np.log(np.maximum(customers - state["discount"] * tables, 0))
            chance = np.logaddexp(seated, np.log(room) + spelled) - np.log(state["strength"] + state["tokens"])
            if state["counts"]:
                f["log_chance"] = np.logaddexp(f["log_chance"].to_numpy(), chance)
            f["tables"] = seat(customers, tables, np.exp(spelled), np.full(len(f), room), state["discount"], random_draw(rng))
            yield f

    out = materialize(spark, words.mapInPandas(sample, words.schema), "seating")
    known.destroy()
    return out


def _byte_counts(words: DataFrame) -> np.ndarray:
    """How many bytes of each value the training vocabulary holds."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8), minlength=256)
        yield pa.RecordBatch.from_arrays([pa.array(range(256), pa.int32()), pa.array(total)], ["byte", "n"])

    rows = words.where("customers > 0").select("word").mapInArrow(count, "byte int, n bigint").groupBy("byte").sum("n").collect()
    out = np.zeros(256, np.int64)
    for byte, n in rows:
        out[byte] = n
    return out


def _cells(spark: SparkSession, words: DataFrame, spelling: Spelling) -> tuple[np.ndarray, np.ndarray]:
    """How often each class follows each context, with one spelling for each of a word's tables."""
    known = spark.sparkContext.broadcast(Spelling(spelling.classes, spelling.share, np.zeros(0)))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(CLASSES ** 4)
        for f in frames:
            keys, word, _ = known.value.cells(f["word"].tolist())
            some = np.bincount(keys, f["tables"].to_numpy()[word])
            total[:len(some)] += some
        at = np.flatnonzero(total)
        yield pd.DataFrame({"cell": at, "n": total[at]})

    rows = words.where("tables > 0").select("word", "tables").mapInPandas(count, "cell bigint, n double")
    found = rows.groupBy("cell").agg(F.sum("n").alias("n")).toPandas().sort_values("cell")  # at most CLASSES**4 cells
    known.destroy()
    return found["cell"].to_numpy(np.int64), found["n"].to_numpy(np.float64)


def learn_words(spark: SparkSession, counts: DataFrame, samples: int = 3, burn_in: int = 1,
                strength: float = 1.0, spell_unknown: bool = False) -> tuple[DataFrame, int, int]:
    """``counts`` (word, customers and any others) with log10 probabilities as score, and the numbers of customers and words.

    The discount follows from how many words occur once and twice.  Words
    without customers share what the others leave, as one class, unless
    ``spell_unknown`` asks for the probability of each one's spelling.
    """
    row = counts.agg(F.sum("customers").alias("tokens"), F.count_if(F.col("customers") > 0).alias("types"),
                     F.count_if(F.col("customers") == 1).alias("once"), F.count_if(F.col("customers") == 2).alias("twice")).first()
    state = {"tokens": row["tokens"] or 0, "tables": row["types"], "strength": strength,
             "discount": min(0.9, max(0.1, (row["once"] + 1) / (row["once"] + 2 * row["twice"] + 2)))}
    words = counts.withColumns({"tables": F.least("customers", F.lit(1)).cast("double"), "log_chance": F.lit(float("-inf"))})
    spelling = Spelling.flat(_byte_counts(counts))
    for s in range(samples):
        if row["types"]:
            spelling.learn(*_cells(spark, words, spelling), np.random.default_rng(s))
        state["counts"] = s >= burn_in
        before, words = words, _sampled(spark, words, spelling, state, s)
        if s:
            _remove(spark, before)
        state["tables"] = words.agg(F.sum("tables")).first()[0] or 0
    score = (F.col("log_chance") - float(np.log(samples - burn_in))) / float(np.log(10))
    if not spell_unknown:
        seen = words.where("customers > 0").agg(F.sum(F.pow(F.lit(10.0), score))).first()[0] or 0.0
        score = F.when(F.col("customers") > 0, score).otherwise(float(np.log10(max(1 - seen, 1e-12))))
    return words.select(*counts.columns, score.alias("score")), state["tokens"], row["types"]


def _pair_tables(piece: _Piece, customers: np.ndarray, parent: np.ndarray, room: np.ndarray, discount: float, samples: int,
                 block: int = 16384) -> list[np.ndarray]:
    """For each sample, the tables of each pair; ``parent`` and ``room`` are those of the piece's words.

    Pairs are seated in blocks of similar counts, which keeps the arrays small.
    """
    out = [np.minimum(customers, 1) for _ in range(samples)]
    several = np.flatnonzero(customers > 1)
    several = several[np.argsort(-np.minimum(customers[several], 32767).astype(np.int16), kind="stable")]  # short numbers are sorted faster
    for start in range(0, len(several), block):
        some = several[start:start + block]
        chance, rooms = parent[piece.pair_word[some]], room[piece.pair_before[some]]
        for s in range(samples):
            out[s][some] = seat(customers[some], np.ones(len(some), np.int64), chance, rooms, discount, keyed_draw(piece.pairs[some], s), alone=8)
    return out


def _ask_words(pieces: DataFrame, words: DataFrame, parts: int, columns: list[str]) -> DataFrame:
    """Columns of ``words`` for the words of each piece, packed by range of their keys."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            keys = _keys(row["keys"])
            part, cuts = _cuts(keys, parts)
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array([row["piece"]] * len(cuts), pa.int64()),
                                              pa.array([_pack(_steps(keys[c])) for c in cuts], pa.binary())], ["part", "piece", "steps"])

    def answer(asked: pa.Table, found: pa.Table) -> pa.Table:
        keys = found["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        keys, values = keys[order], [found[c].to_numpy()[order] for c in columns]
        places = [np.searchsorted(keys, _keys(k)) for k in asked["steps"].to_pylist()]
        return pa.table([asked["piece"], asked["part"], *(pa.array([_pack(v[at]) for at in places], pa.binary()) for v in values)], ["piece", "part", *columns])

    asked = pieces.select("piece", "keys").mapInArrow(ask, "part bigint, piece bigint, steps binary").groupBy("part")
    return asked.cogroup(words.select("part", "key", *(F.col(c).cast("float" if c == "score" else "bigint") for c in columns)).groupBy("part")).applyInArrow(
        answer, ", ".join(["piece bigint, part bigint", *(f"{c} binary" for c in columns)]))


def _answered(found: pa.Table, *columns: str) -> list[np.ndarray]:
    """What a piece has asked for, in the order of its words or pairs."""
    found = found.sort_by("part")
    return [np.concatenate([_unpack(x, np.float32 if c == "score" else np.int64) for x in found[c].drop_null().to_pylist()]) for c in columns]


def _table_sums(piece: _Piece, found: np.ndarray, tables: list[np.ndarray]) -> list[np.ndarray]:
    """Tables at which each word is served (first sample), and those in its own restaurant (all samples).

    An odd number in ``found`` marks the pairs that this piece counts.
    """
    own = np.flatnonzero(found & 1)
    of = [(piece.pair_word, tables[0]), *((piece.pair_before, t) for t in tables)]
    return [np.bincount(word[own], t[own], len(piece.keys)).astype(np.int64) for word, t in of]


def score_texts(spark: SparkSession, docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                samples: int = 2, strength: float = 1.0, spell_unknown: bool = False, piece_tokens: int = 1_000_000) -> DataFrame:
    """Log10 probabilities of all texts, learned from the rows where ``training`` holds.

    Returns, for each row, id_col (an integer), n_tokens (words and one end),
    n_known (tokens seen in training), train_tokens, base_score (a unigram
    model with one added to each count) and score (this model's, which looks at
    the word before).  Null texts count as empty, a null ``training`` as false;
    an empty table gives an empty result.  Both models see words that
    training doesn't have as one class; with ``spell_unknown``, score takes the
    probability of their spelling instead.  Other columns are not used.

    The seating after previous words starts with a table for each pair, and is
    drawn ``samples`` times given each word's share of these tables.  The words
    at the tables then are seated without context (``learn_words``).  Texts get
    the average of the probabilities under these seatings.
    """
    pieces = _write_pieces(spark, number_words(docs, training, id_col, text_col, piece_tokens))
    parts = (pieces.select(F.explode("lengths").alias("n")).agg(F.sum("n")).first()[0] or 0) // 1_000_000 + 8
    counts = materialize(spark, count_words(pieces, parts), "words")
    n, types = counts.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count_if(F.col("seen") > 0)).first()
    answers = count_pairs(spark, pieces, parts)
    once, twice = answers.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("once", "twice"))).first()
    discount = min(0.9, max(0.1, (once + 1) / (once + 2 * twice + 2)))
    answers = answers.select("piece", "part", "found")
    own, seats = [f"tables{s}" for s in range(samples)], [f"seats{s}" for s in range(samples)]

    def sums(piece: _Piece, found: np.ndarray, tables: list[np.ndarray], names: list[str]) -> pa.Table:
        part, cuts = _cuts(piece.keys, parts)
        columns = [_steps(piece.keys[c]) for c in cuts], *([x[c] for c in cuts] for x in _table_sums(piece, found, tables))
        return pa.table([pa.array(part), *(pa.array(map(_pack, c), pa.binary()) for c in columns)], ["part", "steps", "served", *names])

    def first_tables(row: pa.Table, answers: pa.Table) -> pa.Table:
        piece, (found,) = _Piece(row.to_pylist()[0]), _answered(answers, "found")
        return sums(piece, found, [np.ones(len(found))], ["opened"])

    def new_tables(row: pa.Table, answers: pa.Table) -> pa.Table:
        """The sums of the piece's new tables, and in a row of its own the tables of each pair."""
        piece, (found, served, opened) = _Piece(row.to_pylist()[0]), _answered(answers, "found", "served", "opened")
        tables = _pair_tables(piece, found >> 1, served / max(all_tables, 1), strength + discount * opened, discount, samples)
        kept = pa.table([row["piece"], pa.array([0], pa.int64()), *(pa.array([_pack(t)], pa.binary()) for t in tables)], ["piece", "part", *seats])
        return pa.concat_tables([sums(piece, found, tables, own), kept], promote_options="default").select(["piece", "part", "steps", "served", *own, *seats])

    def add_up(sent: DataFrame, words: DataFrame, names: list[str]) -> DataFrame:
        """``words`` with the sums of all pieces."""
        def add(sent: pa.Table, words: pa.Table) -> pa.Table:
            keys = words["key"].to_numpy().view(np.uint64)
            order = np.argsort(keys)
            at = order[np.searchsorted(keys[order], np.concatenate([_keys(k) for k in sent["steps"].to_pylist()]))]
            for old, new in zip(sent.column_names[2:], names):
                total = np.bincount(at, np.concatenate([_unpack(x, np.int64) for x in sent[old].to_pylist()]), len(keys))
                words = words.append_column(new, pa.array(total.astype(np.int64)))
            return words

        columns = ", ".join([f"{c} {t}" for c, t in words.dtypes] + [f"{c} bigint" for c in names])
        return materialize(spark, sent.groupBy("part").cogroup(words.groupBy("part")).applyInArrow(add, columns), "served")

    def score(row: pa.Table, answers: pa.Table) -> pa.Table:
        asked = row.to_pylist()[0]
        piece, (found, seen, word_score) = _Piece(asked), _answered(answers, "found", "seen", "score")
        times, parent, chance = found >> 1, 10 ** word_score.astype(np.float64), np.zeros(len(found))
        for at_pair, in_all in zip(_answered(answers, *seats), _answered(answers, *own)):
            chance += np.where(times > 0, times - discount * at_pair, 0) + (strength + discount * in_all)[piece.pair_before] * parent[piece.pair_word]
        chance /= samples * (strength + seen[piece.pair_before])
        starts = np.cumsum([0, *asked["lengths"][:-1]])
        by_text = [np.add.reduceat(x[at], starts) for x, at in (
            ((seen > 0).astype(np.int64), piece.word), (np.log10((seen + 1) / (n + types + 1)), piece.word), (np.log10(chance), piece.at))]
        return pa.table([pa.array(asked["ids"], pa.int64()), pa.array(asked["lengths"], pa.int64()), *map(pa.array, by_text)],
                        ["id", "n_tokens", "n_known", "base_score", "score"])

    def with_answers(columns: list[str], *more: DataFrame):
        """Each piece with the counts of its pairs and what else it has asked for."""
        found = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), more, answers)
        return pieces.select("piece", "keys", "tokens", *columns).groupBy("piece").cogroup(found.groupBy("piece"))

    words = add_up(with_answers([]).applyInArrow(first_tables, "part bigint, steps binary, served binary, opened binary"), counts, ["served", "opened"])
    _remove(spark, counts)
    all_tables = words.agg(F.sum("served")).first()[0] or 0
    seated = materialize(spark, with_answers([], _ask_words(pieces, words, parts, ["served", "opened"])).applyInArrow(
        new_tables, ", ".join(["piece bigint, part bigint", *(f"{c} binary" for c in ["steps", "served", *own, *seats])])), "seated", **PACKED)
    summed = add_up(seated.where("steps is not null").select("part", "steps", "served", *own), words.drop("served", "opened"), ["customers", *own])
    _remove(spark, words)
    words = learn_words(spark, summed, strength=strength, spell_unknown=spell_unknown)[0]
    _remove(spark, summed)
    scored = with_answers(["ids", "lengths"], _ask_words(pieces, words, parts, ["seen", "score", *own]),
                          seated.where("steps is null").select("piece", "part", *seats)).applyInArrow(
        score, "id bigint, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(n).cast("bigint").alias("train_tokens"), "base_score", "score")
