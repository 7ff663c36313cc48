"""Finds personal data with patterns and a character-level neural tagger.

E-mail addresses, IP addresses, payment cards and phone numbers in their usual
form are found by patterns.  A bidirectional LSTM with a CRF on top, trained in
numpy on windows of text labelled with such spans, finds variants that the
patterns miss, such as a phone number without its plus sign.  What it proposes
must pass the same checks (digit counts, card checksum, address parts).

Every kind holds a digit or an at sign, so the tagger reads the surroundings
of these characters, wherever they stand in a text; elsewhere it could find
nothing.  Overlapping windows share their evidence: their emissions are
averaged, weighted by the distance from the window's edge, and each stretch of
text is decoded once as a whole.
"""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]")


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def passes_checksum(digits: str) -> bool:
    """The Luhn checksum of payment cards."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def is_valid(kind: str, text: str) -> bool:
    """Whether a span's text can be of this kind."""
    digits = _digits(text)
    if kind == "email":
        return re.fullmatch(r"[^@\s]+@[^@\s]+\.[^@\s]+", text) is not None
    if kind == "ip":
        parts = text.split(".")
        return len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_checksum(digits)
    return 9 <= len(digits) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """Each four numbers of a run of numbers joined by dots."""
    for run in _DOTTED.finditer(text):
        parts = [m.span() for m in re.finditer("[0-9]+", run[0])]
        for i in range(0, len(parts) - 3, 4):
            yield run.start() + parts[i][0], run.start() + parts[i + 3][1]


def pattern_spans(text: str | None) -> list[Span]:
    """Leftmost, non-overlapping spans of each kind that pass its check, by start, then kind."""
    if not text or not _TRIGGER.search(text):
        return []
    found = [("email", *s) for s in _emails(text)] + [("ip", *s) for s in _addresses(text)]
    found += [("card", *m.span()) for m in _CARD.finditer(text)] + [("phone", *m.span()) for m in _PHONE.finditer(text)]
    good = [s for s in found if s[0] == "email" or is_valid(s[0], text[s[1]:s[2]])]
    return sorted(good, key=lambda s: (s[1], KINDS.index(s[0])))


def _softmax_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class Tagger:
    """A bidirectional LSTM over characters with CRF transitions between tags.

    Tag 0 is outside; each kind has a tag for its first character and one for
    the others.
    """

    weights: dict[str, np.ndarray]

    TAGS = 1 + 2 * len(KINDS)
    CHARS = 130

    @classmethod
    def new(cls, hidden: int = 16, embedded: int = 12, seed: int = 7) -> "Tagger":
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
        w = {"embed": rng.normal(0, 0.5, (cls.CHARS, embedded)), "out": draw(2 * hidden, cls.TAGS), "bias": np.zeros(cls.TAGS),
             "moves": np.zeros((cls.TAGS, cls.TAGS))}
        for way in ("right", "left"):
            w[f"{way}_in"], w[f"{way}_own"] = draw(embedded, 4 * hidden), draw(hidden, 4 * hidden)
            w[f"{way}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], hidden)
        return cls(w)

    @staticmethod
    def read(texts: list[str], length: int) -> np.ndarray:
        """Character numbers: ASCII as it is, 128 for others, 129 after the end."""
        out = np.full((len(texts), length), 129)
        for row, t in zip(out, texts):
            row[:len(t)] = np.minimum(np.frombuffer(t.encode("utf-32-le", "surrogatepass"), "<u4"), 128)
        return out

    def _run(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        w, own = self.weights, self.weights[f"{way}_own"]
        n, length, _ = x.shape
        hidden = len(own)
        gates_in = x @ w[f"{way}_in"] + w[f"{way}_bias"]
        h = c = np.zeros((n, hidden))
        out, steps = np.zeros((n, length, hidden)), []
        for t in range(length) if way == "right" else range(length - 1, -1, -1):
            gates = gates_in[:, t] + h @ own
            i, f, o = (_sigmoid(gates[:, k * hidden:(k + 1) * hidden]) for k in range(3))
            g = np.tanh(gates[:, 3 * hidden:])
            before = h, c
            c = f * c + i * g
            h = o * np.tanh(c)
            out[:, t] = h
            steps.append((t, i, f, o, g, c, *before))
        return out, steps

    def emissions(self, chars: np.ndarray) -> np.ndarray:
        x = self.weights["embed"][chars]
        both = np.concatenate([self._run(x, "right")[0], self._run(x, "left")[0]], axis=2)
        return both @ self.weights["out"] + self.weights["bias"]

    def gradients(self, chars: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The mean negative log-likelihood of the tags and its gradients."""
        w, n, length = self.weights, *chars.shape
        x = w["embed"][chars]
        runs = {way: self._run(x, way) for way in ("right", "left")}
        both = np.concatenate([runs["right"][0], runs["left"][0]], axis=2)
        emit, moves = both @ w["out"] + w["bias"], w["moves"]
        ahead, behind = [emit[:, 0]], [np.zeros((n, self.TAGS))]
        for t in range(1, length):
            ahead.append(emit[:, t] + _softmax_sum(ahead[-1][:, :, None] + moves, 1))
            behind.append(_softmax_sum(moves + (emit[:, length - t] + behind[-1])[:, None, :], 2))
        ahead, behind = np.stack(ahead, 1), np.stack(behind[::-1], 1)
        total = _softmax_sum(ahead[:, -1], 1)
        rows, at = np.arange(n)[:, None], np.arange(length)
        d_emit = np.exp(ahead + behind - total[:, None, None])
        pairs = np.exp(ahead[:, :-1, :, None] + moves + (emit + behind)[:, 1:, None, :] - total[:, None, None, None]).sum((0, 1))
        loss = total.sum() - emit[rows, at, tags].sum() - moves[tags[:, :-1], tags[:, 1:]].sum()
        d_emit[rows, at, tags] -= 1
        np.subtract.at(pairs, (tags[:, :-1], tags[:, 1:]), 1)
        grad = {"moves": pairs, "out": np.tensordot(both, d_emit, ((0, 1), (0, 1))), "bias": d_emit.sum((0, 1))}
        d_both, d_x = d_emit @ w["out"].T, np.zeros_like(x)
        hidden = both.shape[2] // 2
        for way, d_out in (("right", d_both[:, :, :hidden]), ("left", d_both[:, :, hidden:])):
            own, d_own = w[f"{way}_own"], np.zeros_like(w[f"{way}_own"])
            d_gates = np.zeros((n, length, 4 * hidden))
            d_h = d_c = np.zeros((n, hidden))
            for t, i, f, o, g, c, h_before, c_before in reversed(runs[way][1]):
                d_h = d_h + d_out[:, t]
                tanh_c = np.tanh(c)
                d_c = d_c + d_h * o * (1 - tanh_c ** 2)
                d = np.concatenate([d_c * g * i * (1 - i), d_c * c_before * f * (1 - f), d_h * tanh_c * o * (1 - o), d_c * i * (1 - g ** 2)], 1)
                d_gates[:, t] = d
                d_own += h_before.T @ d
                d_h, d_c = d @ own.T, d_c * f
            grad |= {f"{way}_own": d_own, f"{way}_bias": d_gates.sum((0, 1)), f"{way}_in": np.tensordot(x, d_gates, ((0, 1), (0, 1)))}
            d_x += d_gates @ w[f"{way}_in"].T
        grad["embed"] = np.zeros_like(w["embed"])
        np.add.at(grad["embed"], chars, d_x)
        return loss / n, {k: g / n for k, g in grad.items()}

    def train(self, chars: np.ndarray, tags: np.ndarray, passes: int = 12, batch: int = 50, rate: float = 0.01, seed: int = 7) -> float:
        """Fits the weights by Adam; returns the last pass's mean loss."""
        rng, step, losses = np.random.default_rng(seed), 0, [0.0]
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for _ in range(passes):
            order, losses = rng.permutation(len(chars)), []
            for a in range(0, len(order), batch):
                some, step = order[a:a + batch], step + 1
                loss, grad = self.gradients(chars[some], tags[some])
                losses.append(loss)
                for k, g in grad.items():
                    g = np.clip(g, -5, 5)
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.001 * (g * g - second[k])
                    self.weights[k] -= rate * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
        return float(np.mean(losses)) if losses else 0.0

    def best_tags(self, emit: np.ndarray) -> list[int]:
        """The most probable tags of one stretch of text."""
        moves, back, score = self.weights["moves"], [], emit[0]
        for e in emit[1:]:
            ways = score[:, None] + moves
            back.append(ways.argmax(0))
            score = ways.max(0) + e
        tags = [int(score.argmax())]
        for b in reversed(back):
            tags.append(int(b[tags[-1]]))
        return tags[::-1]


def stretches(text: str, margin: int) -> list[tuple[int, int]]:
    """The parts of a text within ``margin`` characters of a digit or at sign."""
    out: list[tuple[int, int]] = []
    for m in re.finditer(r"[0-9@]+", text):
        a, b = max(0, m.start() - margin), min(len(text), m.end() + margin)
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], b
        else:
            out.append((a, b))
    return out


def tagged_spans(tagger: Tagger, texts: list[str], window: int = 64, margin: int = 24) -> list[list[Span]]:
    """The tagger's spans in each text, before any check."""
    places = [(n, a, b) for n, t in enumerate(texts) for a, b in stretches(t, margin)]
    out: list[list[Span]] = [[] for _ in texts]
    starts = [(p, s) for p, (_, a, b) in enumerate(places) for s in range(a, max(a + 1, b - window // 2), window // 2)]
    weight = np.minimum(np.arange(1, window + 1), np.arange(window, 0, -1))[:, None]
    sums = [np.zeros((b - a, tagger.TAGS)) for _, a, b in places]
    weights = [np.zeros((b - a, 1)) for _, a, b in places]
    for first in range(0, len(starts), 512):
        some = starts[first:first + 512]
        emit = tagger.emissions(tagger.read([texts[places[p][0]][s:min(s + window, places[p][2])] for p, s in some], window))
        for (p, s), e in zip(some, emit):
            a = s - places[p][1]
            n = min(window, len(sums[p]) - a)
            sums[p][a:a + n] += e[:n] * weight[:n]
            weights[p][a:a + n] += weight[:n]
    for (n, a, _), emit, w in zip(places, sums, weights):
        tags = tagger.best_tags(emit / w) + [0]
        start = 0
        for i in range(1, len(tags)):
            if tags[i] != tags[i - 1] + tags[i - 1] % 2:  # not the tag that continues the one before
                if tags[i - 1]:
                    out[n].append((KINDS[(tags[i - 1] - 1) // 2], a + start, a + i))
                start = i
    return out


def find_spans(tagger: Tagger, texts: list[str | None]) -> list[tuple[list[Span], list[Span]]]:
    """Per text: the patterns' spans, and those the tagger adds where they found nothing."""
    filled = [t or "" for t in texts]
    out = []
    for text, proposed in zip(filled, tagged_spans(tagger, filled)):
        base = pattern_spans(text)
        out.append((base, [s for s in proposed if is_valid(s[0], text[s[1]:s[2]]) and all(s[2] <= b[1] or s[1] >= b[2] for b in base)]))
    return out


def labelled_windows(texts: list[str], window: int = 64, seed: int = 7, max_places: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Training windows around digits and at signs, tagged with the patterns' spans.

    A text gives ``max_places`` windows at most, those whose characters have the
    smallest hashes, wherever they stand.

    Half of the phone numbers lose their plus sign, so that the tagger learns
    their shape and not the sign.
    """
    rng, parts, tags = np.random.default_rng(seed), [], []
    for text in texts:
        spans = pattern_spans(text)
        places = sorted(stretches(text, 24), key=lambda place: zlib.crc32(text[slice(*place)].encode()))
        for a, b in sorted(places[:max_places]):
            start = max(0, a - int(rng.integers(0, 8)))
            part, tag = text[start:start + window], np.zeros(window, np.int64)
            for kind, s, e in spans:
                if e > start and s < start + window:
                    tag[max(0, s - start):e - start] = 2 + 2 * KINDS.index(kind)
                    if s >= start:
                        tag[s - start] -= 1
            if "+" in part and rng.random() < 0.5:
                at = part.index("+")
                if at + 1 < window and tag[at] == 1 + 2 * KINDS.index("phone"):
                    part, tag = part[:at] + part[at + 1:], np.append(np.delete(tag, at), 0)
                    tag[at] -= 1
            parts.append(part)
            tags.append(tag)
    return Tagger.read(parts, window), np.array(tags).reshape(-1, window)


def learn_tagger(docs: DataFrame, text_col: str = "text", max_texts: int = 1500, max_chars: int = 5000,
                  max_places: int = 8) -> Tagger:
    """Trains a tagger on a fixed sample of ``max_texts`` texts that hold a digit or at sign.

    The sample only fits the tagger: texts over ``max_chars`` characters don't
    take part in it, those with the smallest hash come first, and each gives
    ``max_places`` places at most, chosen by hash, too.
    """
    usable = (docs.where(F.col(text_col).rlike("[0-9@]") & (F.length(text_col) <= max_chars))
              .select(F.col(text_col).alias("text"), F.xxhash64(text_col).alias("key")))
    chosen = usable.select("key").distinct().orderBy("key").limit(max_texts)  # at most max_texts numbers
    sample = usable.join(F.broadcast(chosen), "key", "left_semi").dropDuplicates(["key"]).orderBy("key").collect()
    tagger = Tagger.new()
    chars, tags = labelled_windows([r["text"] for r in sample], max_places=max_places)
    if len(chars):
        tagger.train(chars, tags)
    return tagger


def with_personal_data(spark: SparkSession, docs: DataFrame, tagger: Tagger, text_col: str = "text") -> DataFrame:
    """``docs`` with ``pattern_spans`` and ``tagger_spans``, arrays of (kind, start, end).

    Positions count characters and the end is exclusive.  Null and empty texts
    have no spans; columns of these names are replaced.
    """
    known = spark.sparkContext.broadcast(tagger)
    spans = "array<struct<kind:string,start:int,end:int>>"

    @F.pandas_udf(f"pattern_spans {spans}, tagger_spans {spans}")
    def find(texts: pd.Series) -> pd.DataFrame:
        as_rows = lambda found: [{"kind": k, "start": a, "end": b} for k, a, b in found]
        return pd.DataFrame([(as_rows(a), as_rows(b)) for a, b in find_spans(known.value, texts.tolist())], columns=["pattern_spans", "tagger_spans"])

    found = docs.drop("pattern_spans", "tagger_spans").withColumn("_found", find(F.col(text_col)))
    return found.withColumns({c: F.col(f"_found.{c}") for c in ("pattern_spans", "tagger_spans")}).drop("_found")
