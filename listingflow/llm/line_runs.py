"""Removes repeated runs of lines with a suffix array over line numbers.

Every line with a word becomes a number (its hash), so a document is a
sequence of numbers and the corpus one long text over them.  Prefix doubling
sorts the suffixes of that text by their first ``min_lines`` lines: ranks by 1
line give ranks by 2, those give ranks by 4, and so on.  Only positions whose
prefix occurs again are carried on, as a unique prefix has its final place.
Neighbours in the sorted order with the same rank share a prefix of at least
``min_lines`` lines: they form a longest-common-prefix interval.  Its first
occurrence stays and the others go; as every position of a longer repeated run
starts such a prefix, the overlapping removals add up to the maximal run.

A long line is a passage of its own, so its later copies go whatever stands
around them.  Short lines also recur in unrelated texts; they go in runs only.

Only DataFrame and SQL functions are used.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from listingflow.session import materialize

#: Lines holding anything but ASCII white space, in order.
_LINES = r"filter(split({text}, '\n'), l -> l rlike '[^ \\t-\\r]')"


def lines_of(text_col: str) -> Column:
    """The lines of a text that hold a word."""
    return F.expr(_LINES.format(text=f"`{text_col}`"))


def _line_table(docs: DataFrame, id_col: str, text_col: str, long_words: int) -> DataFrame:
    def is_long(line: Column) -> Column:  # words are counted only where they can be enough
        return (F.length(line) >= 2 * long_words - 1) & (F.regexp_count(line, F.lit(r"[^ \t-\r]+")) >= long_words)

    lines = F.transform(lines_of(text_col), lambda l: F.struct(F.xxhash64(l).alias("rank"), is_long(l).alias("long")))
    return docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("key"), F.posexplode(lines).alias("line", "of")).select(
        "doc", "key", "line", "of.rank", "of.long")


def repeated_lines(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """The rows of ``lines`` whose line occurs again."""
    lines = materialize(spark, lines, "lines")
    # written first: Spark splits a very common line in a join of stored tables, but not right after a grouping
    again = materialize(spark, lines.groupBy("rank").agg(F.count("*").alias("times")).where("times > 1").select("rank"), "again")
    return materialize(spark, lines.join(again, "rank").select(*lines.columns), "ranks")


def repeated_prefixes(spark: SparkSession, ranked: DataFrame, min_lines: int) -> DataFrame:
    """Positions (doc, key, line) whose next ``min_lines`` lines occur again, with their rank.

    ``ranked`` are the repeated lines.  Ranks follow the order of the suffixes,
    so equal ranks are neighbours in the suffix array.  Each depth is written
    once, which fixes its ranks.
    """
    depth = 1
    while depth < min_lines:
        step = min(depth, min_lines - depth)
        ahead = Window.partitionBy("doc", "key").orderBy("line").rangeBetween(step, step)
        pairs = ranked.withColumn("next", F.max("rank").over(ahead)).where("next is not null")
        order = materialize(spark, (pairs.groupBy("rank", "next").agg(F.count("*").alias("times")).where("times > 1")
                                    .orderBy("rank", "next")
                                    .select("rank", "next", F.monotonically_increasing_id().alias("deeper"))), "order")
        ranked = materialize(spark, pairs.join(order, ["rank", "next"])
                             .select("doc", "key", "line", F.col("deeper").alias("rank")), "ranks")
        depth += step
    return ranked


def later_copies(spark: SparkSession, ranked: DataFrame, min_lines: int) -> DataFrame:
    """Lines to remove, as (doc, key, line); a line can come more than once."""
    place = F.struct(F.col("doc").isNotNull().alias("named"), F.col("doc"), F.col("key"), F.col("line"))
    placed = ranked.withColumn("place", place)
    first = materialize(spark, placed.groupBy("rank").agg(F.min("place").alias("first")), "first")
    return (placed.join(first, "rank").where("place > first")
            .select("doc", "key", F.explode(F.sequence("line", F.col("line") + (min_lines - 1))).alias("line")))


def drop_repeated_runs(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       min_lines: int = 2, long_words: int = 50) -> DataFrame:
    """``docs`` without later copies of runs of ``min_lines`` or more lines, and of lines of ``long_words`` or more words.

    The first copy, by id and then line, stays, whether the others are in the
    same document or not; null ids come first.  Where a later copy overlaps the
    first, the shared lines go too: of ``a, a, a`` one ``a`` stays.  Lines are
    compared by a 64-bit hash.  Lines without a word take no
    part and go with the removed ones: a document that loses lines keeps the
    others joined by newlines, any other text stays as it is.  A document that
    loses every line stays with an empty text, a null text stays null.  Rows
    equal in id and text count as one document.  Adds ``n_lines`` and
    ``n_removed_lines`` (lines with a word).  Empty tables give empty results.
    """
    again = repeated_lines(spark, _line_table(docs, id_col, text_col, long_words))
    removed = later_copies(spark, repeated_prefixes(spark, again, min_lines), min_lines).union(later_copies(spark, again.where("long"), 1))
    removed = materialize(spark, removed.groupBy("doc", "key").agg(F.collect_set("line").alias("removed")), "removed").select(
        F.col("doc").alias("_doc"), F.col("key").alias("_key"), F.col("removed").alias("_removed")).hint("merge")  # can be of any size
    joined = docs.withColumn("_text_key", F.xxhash64(text_col)).join(
        removed, F.col("_text_key").eqNullSafe(F.col("_key")) & F.col(id_col).eqNullSafe(F.col("_doc")), "left")
    # transform over a one-element array binds the split lines to a name, so they are split once
    cut = F.expr(f"""inline(transform(array(coalesce({_LINES.format(text=f'`{text_col}`')}, array())), l -> struct(
        size(l) as n_lines,
        coalesce(size(_removed), 0) as n_removed_lines,
        if(_removed is null, `{text_col}`, array_join(transform(
            array_except(sequence(0, size(l) - 1), _removed), i -> l[i]), '\n')) as _text)))""")
    kept = [c for c in docs.columns if c not in ("n_lines", "n_removed_lines")]
    out = joined.select(*[F.col(f"`{c}`") for c in kept], cut)
    return out.withColumn(text_col, F.col("_text")).drop("_text")
