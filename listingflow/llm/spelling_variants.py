"""Groups spelling variants: words that differ by one character.

Two words that differ by one inserted, deleted or replaced character share at
least one of any two disjoint bigrams of either word, because one edit can
only break one of the two.  So each word chooses two disjoint *pivots* among
its rarest bigrams, by dynamic programming over their positions, and meets only
words that have a pivot among *their* rarest bigrams, at a position and with a
length that one edit allows.  Candidates are then compared in full.

A word's rarest bigrams are those up to its third rarest one.  Of two near
words, take the one whose third rarest bigram is the rarer: its surviving pivot
is at least as rare, so the other word has it among its rarest, too.

Tables of words are joined by sorting both sides.  They lie compressed in
files, so they look small enough to be sent whole through the session's process, where
they take many times that memory.
"""

from math import ceil, log, log2

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from listingflow.session import materialize

#: How length and position of a shared bigram can differ between near words.
SHIFTS = [(0, 0), (1, 0), (1, 1), (-1, 0), (-1, -1)]


def pivots(grams: Column) -> Column:
    """Two disjoint bigrams of least summed frequency from ``grams``, structs (pos, gram, freq) in order of position.

    One pass keeps the best single bigram up to the one before (``last``) and
    up to the one before that (``older``), and the best pair so far.
    """
    item = "struct<pos:int,gram:string,freq:bigint>"
    nothing = F.lit(None).cast(item)
    start = F.struct(nothing.alias("older"), nothing.alias("last"), F.lit(None).cast("int").alias("last_pos"),
                     F.lit(None).cast(f"struct<cost:bigint,first:{item},second:{item}>").alias("pair"))

    def rarer(a: Column, b: Column) -> Column:
        return F.when(a.isNull() | (b["freq"] < a["freq"]), b).otherwise(a)

    def step(state: Column, gram: Column) -> Column:
        # the bigram just before overlaps this one if it starts one character earlier
        before = F.when(state["last_pos"] == gram["pos"] - 1, state["older"]).otherwise(state["last"])
        pair = F.when(before.isNotNull(), F.struct((before["freq"] + gram["freq"]).alias("cost"), before.alias("first"), gram.alias("second")))
        return F.struct(state["last"].alias("older"), rarer(state["last"], gram).alias("last"), gram["pos"].alias("last_pos"),
                        F.when(state["pair"].isNull() | (pair["cost"] < state["pair"]["cost"]), pair).otherwise(state["pair"]).alias("pair"))

    return F.aggregate(grams, start, step, lambda s: F.filter(F.array(s["pair"]["first"], s["pair"]["second"]), lambda g: g.isNotNull()))


def near_words(spark: SparkSession, words: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of words that differ by exactly one character.

    ``words`` has a column ``word`` of distinct words; those of fewer than four
    characters, which may have no two disjoint bigrams after an edit, and nulls
    are left out.
    """
    words = words.select("word").where("length(word) >= 4")
    spelled = words.select("word", F.posexplode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2))))
                           .alias("pos", "gram"))
    common = spelled.groupBy("gram").agg(F.count("*").alias("freq"))
    grams = spelled.join(common.hint("merge"), "gram").groupBy("word").agg(F.array_sort(F.collect_list(F.struct("pos", "gram", "freq"))).alias("grams"))
    # by frequency, then text: the same order for all words
    ranks = F.array_sort(F.transform("grams", lambda g: F.struct(g["freq"].alias("freq"), g["gram"].alias("gram"))))
    ranked = grams.withColumn("third", F.get(ranks, F.lit(2)))
    rare = F.filter("grams", lambda g: F.struct(g["freq"].alias("freq"), g["gram"].alias("gram")) <= F.col("third"))
    chosen = ranked.select("word", F.length("word").alias("length"), "third", rare.alias("rare"))
    chosen = materialize(spark, chosen.select("word", "length", "third", "rare", pivots(F.col("rare")).alias("pivots")), "word_grams")

    asking = chosen.select(F.col("word").alias("a"), F.col("third").alias("a_third"), "length", F.explode("pivots").alias("g"))
    asking = asking.select("a", "a_third", "length", "g.gram", "g.pos")
    shifts = F.array(*[F.struct(F.lit(n).alias("longer"), F.lit(p).alias("later")) for n, p in SHIFTS])
    asked = chosen.select(F.col("word").alias("b"), F.col("third").alias("b_third"), "length", F.explode("rare").alias("g"))
    asked = asked.select("b", "b_third", "length", "g", F.explode(shifts).alias("s")).select(
        "b", "b_third", (F.col("length") + F.col("s.longer")).alias("length"), "g.gram", (F.col("g.pos") + F.col("s.later")).alias("pos"))
    met = asking.join(asked.hint("merge"), ["gram", "pos", "length"]).where("a_third <= b_third and a <> b and levenshtein(a, b, 1) = 1")
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def variant_groups(spark: SparkSession, words: DataFrame, times_more: int = 5) -> DataFrame:
    """For each word its near words, the form it is a variant of, and the root of the chain of forms.

    ``words`` has distinct ``word`` and their counts ``n``.  A word's form is its
    most frequent near word (ties: the first in code-point order), if that is
    at least ``times_more`` times as frequent; else null.  ``root`` follows the
    forms to the last one.  Returns word, form, root, n, n_near, form_n.
    """
    words = materialize(spark, words.where("word is not null").select("word", "n"), "words")
    pairs = materialize(spark, near_words(spark, words), "near_words")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both.join(words.select(F.col("word").alias("b"), F.col("n").alias("b_n")).hint("merge"), "b")
    best = near.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("b_n"), "b")).alias("best"))
    formed = words.join(best.hint("merge"), "word", "left").withColumn("form_n", -F.col("best").getField("col1"))
    is_form = F.col("form_n") >= times_more * F.col("n")
    formed = materialize(spark, formed.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
                                              F.when(is_form, F.col("best.b")).alias("form"), F.when(is_form, F.col("form_n")).alias("form_n")), "forms")

    # counts grow by a factor with each form, which bounds the chains; each round doubles the steps taken
    most = words.agg(F.max("n")).first()[0] or 1
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(1 + log(most, times_more)))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(spark, roots.join(onward.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return (formed.join(roots.hint("merge"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
