"""Judges document quality by weak supervision over simple rules.

Each rule looks at one measure of a text and votes good (1), bad (-1) or
abstains (0).  No rule is trusted outright: expectation-maximisation over the
votes of all documents estimates how often each rule is right on good documents
and on each kind of junk, without labels, and a document's verdict is its
posterior probability of being good.

Documents enter the estimation only through their vote pattern, of which there
are at most 3 to the power of the number of rules, so the estimation works on a
short list of counts whatever the size of the corpus.

Only DataFrame and SQL functions are used.
"""

from functools import reduce
from math import exp, log
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from listingflow.session import materialize

_SPACE = r"' \t\n\u000B\u000C\r'"

#: Per document, all counts the rules use.  One-element arrays bind a value to a
#: name, so that it is computed once.  The hashes of windows of eight words come
#: from those of four, two and one; only texts where one repeats sort them.
_MEASURES = r"""inline(transform(array(coalesce({text}, '')), t ->
  element_at(transform(array(if(trim(BOTH {space} FROM t) = '', cast(array() AS array<string>),
                                split(trim(BOTH {space} FROM t), '[ \\t-\\r]+'))), w ->
  element_at(transform(array(filter(split(t, '\n'), l -> l rlike '[^ \\t-\\r]')), l ->
  element_at(transform(array(transform(w, x -> xxhash64(x))), h1 ->
  element_at(transform(array({h2}), h2 ->
  element_at(transform(array({h4}), h4 ->
  element_at(transform(array({h8}), h ->
    struct(
      cast(size(w) AS bigint) AS n_words,
      cast(length(array_join(w, '')) AS bigint) AS word_chars,
      cast(regexp_count(t, '[#*$%&|<>]') AS bigint) AS n_symbols,
      cast(size(l) - size(array_distinct(l)) AS bigint) AS n_dup_lines,
      if(size(array_distinct(h)) = size(h), 0L,
        element_at(transform(array(sort_array(transform(h, (x, i) -> struct(x AS x, i AS i)))), s ->
        element_at(transform(array(sort_array(transform(
            filter(s, (e, j) -> e.x = get(s, j - 1).x OR e.x = get(s, j + 1).x), e -> e.i))), p ->
          aggregate(transform(p, (i, j) -> least(8, coalesce(get(p, j + 1) - i, 8))), 0L, (a, n) -> a + n)), 1)), 1)
      ) AS n_repeat_words,
      cast(size(array_distinct(h1)) AS bigint) AS n_distinct_words,
      cast(regexp_count(t, '\\p{{Lu}}') AS bigint) AS n_upper,
      cast(regexp_count(t, '[.!?]') AS bigint) AS n_ends,
      cast(regexp_count(t, '!') AS bigint) AS n_exclaims)
  ), 1)), 1)), 1)), 1)), 1)), 1)))"""


def _longer(hashes: str, step: int) -> str:
    """Hashes of runs twice as long: each with the one ``step`` words on."""
    return (f"if(size({hashes}) <= {step}, cast(array() AS array<bigint>), zip_with("
            f"slice({hashes}, 1, size({hashes}) - {step}), slice({hashes}, {step} + 1, size({hashes})), (a, b) -> xxhash64(a, b)))")


def text_measures(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Counts per document: words, their characters, symbols, repeats and more.

    ``keep`` lists columns to carry along.  A null text counts as empty.
    """
    columns = [F.col(f"`{c}`") for c in keep or []]
    return docs.select(*columns, F.expr(_MEASURES.format(
        text=f"`{text_col}`", space=_SPACE, h2=_longer("h1", 1), h4=_longer("h2", 2), h8=_longer("h4", 4))))


#: Rule name -> measure, and the bounds up to which it votes good and beyond
#: which it votes bad; between them it abstains.
RULES = {
    "symbols": ("n_symbols / n_words", 0.05, 0.3),
    "capitals": ("n_upper / word_chars", 0.2, 0.5),
    "exclamations": ("n_exclaims / n_words", 0.05, 0.3),
    "repeated_words": ("n_repeat_words / n_words", 0.1, 0.3),
    "same_words": ("1 - n_distinct_words / n_words", 0.7, 0.9),
    "long_words": ("word_chars / n_words", 7.5, 12.0),
    "long_sentences": ("n_words / (n_ends + 1)", 50, 200),
}


def votes() -> list[Column]:
    """One column per rule, from the measures: 1 good, -1 bad, 0 abstains (also without words)."""
    return [F.expr(f"CASE WHEN n_words = 0 THEN 0 WHEN {measure} > {bad} THEN -1 WHEN {measure} <= {good} THEN 1 ELSE 0 END").alias(rule)
            for rule, (measure, good, bad) in RULES.items()]


#: For good documents ("") and the kind of junk each rule knows: its share of all
#: documents, and how often each rule's votes on it are bad ones.
Kinds = dict[str, tuple[float, dict[str, float]]]


def _log_weight(share: float, bad: dict[str, float]) -> tuple[float, dict[str, tuple[float, float]]]:
    """The logarithm of a kind's share, and of each rule's bad and good votes on it."""
    return log(share), {r: (log(p), log(1 - p)) for r, p in bad.items()}


def estimate_kinds(patterns: list[tuple[tuple[int, ...], int]], rules: list[str], rounds: int = 50) -> Kinds:
    """How the rules vote on good documents and on junk, by expectation-maximisation.

    ``patterns`` are the votes that occur, one per rule, with the number of
    documents that voted so.  Junk comes in kinds that have little in common, so
    each rule has a kind of its own, on which at least half of its votes are
    bad; on good documents at most one in a hundred is.  Within these bounds all
    shares are estimated from the votes.
    """
    kinds: Kinds = {k: (0.8 if k == "" else 0.2 / len(rules), {r: 0.9 if r == k else 0.05 if k else 0.002 for r in rules}) for k in ["", *rules]}
    total = sum(n for _, n in patterns)
    for _ in range(rounds if total else 0):
        weights = {k: _log_weight(*v) for k, v in kinds.items()}
        size, cast = dict.fromkeys(kinds, 0.0), {(k, r, v): 0.0 for k in kinds for r in rules for v in (-1, 1)}
        for pattern, n in patterns:
            chance = {k: exp(w + sum(by[r][v > 0] for r, v in zip(rules, pattern) if v)) for k, (w, by) in weights.items()}
            whole = sum(chance.values())
            for k, c in chance.items():
                size[k] += n * c / whole
                for r, v in zip(rules, pattern):
                    if v:
                        cast[k, r, v] += n * c / whole
        before, kinds = kinds, {}
        for k in before:
            bad = {r: (cast[k, r, -1] + 0.02) / (cast[k, r, -1] + cast[k, r, 1] + 1) for r in rules}
            bad = {r: min(0.01, max(1e-5, p)) if k == "" else min(0.999, max(0.5 if r == k else 1e-3, p)) for r, p in bad.items()}
            kinds[k] = (size[k] + 0.01) / (total + 0.01 * len(before)), bad
        if max(abs(kinds[k][0] - before[k][0]) for k in kinds) < 1e-6:
            break
    return kinds


def posterior(kinds: Kinds) -> Column:
    """The probability that a document with these votes is good."""
    chances = []
    for share, bad in kinds.values():
        score, by = _log_weight(share, bad)
        total = F.lit(score)
        for rule, (against, for_it) in by.items():
            total = total + F.when(F.col(rule) < 0, against).when(F.col(rule) > 0, for_it).otherwise(0.0)
        chances.append(F.exp(total))
    return chances[0] / reduce(add, chances)


def judge_quality(spark: SparkSession, docs: DataFrame, text_col: str = "text", keep: list[str] | None = None,
                  min_words: int = 20, max_repeated_percent: int = 30, threshold: float = 0.5) -> DataFrame:
    """Measures, votes and the verdict for every document.

    Returns the columns in ``keep``, the measures, one vote per rule,
    ``base_failed`` (fewer than ``min_words`` words, or more than
    ``max_repeated_percent`` of them in repeated eight-word windows), ``quality`` (the
    posterior probability, 0 to 1) and ``kept``: not failed, and quality at
    least ``threshold``.  Null and empty texts fail; an empty table gives an
    empty result; repeated rows are judged alike.
    """
    clash = {*RULES, "base_failed", "quality", "kept"} & set(keep or [])
    if clash:
        raise ValueError(f"rename these columns first: {sorted(clash)}")
    measured = text_measures(docs, text_col, keep).select("*", *votes())
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeated_percent)
    measured = materialize(spark, measured.withColumn("base_failed", failed), "measures")
    patterns = measured.where("n_words > 0").groupBy(*RULES).count().collect()  # at most 3 ** len(RULES) rows
    kinds = estimate_kinds([(tuple(p)[:-1], p[-1]) for p in sorted(patterns)], list(RULES))
    judged = measured.withColumn("quality", posterior(kinds))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
