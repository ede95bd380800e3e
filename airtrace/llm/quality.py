"""Quality rules: counts that mark broken texts, and distance from normal language.

Each document's histogram of character classes and of common words is compared
with that of its language, summed over all documents, by the Jensen-Shannon
distance (0 for equal histograms, 1 for disjoint ones). Short texts are not
judged this way, as their histograms say little. A text that has none of its
language's common words is at a distance that depends on how common these are,
so longer texts are also judged by how near they come to that distance.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrace.llm.common import SPACES, WORD, let, table, written

#: Character classes, as patterns that are taken out of the text in this order; the rest is a class too.
CLASSES = {"lower": r"\p{Ll}+", "upper": r"\p{Lu}+", "space": SPACES, "digit": r"\p{Nd}+", "stop": r"[.,;:!?'()-]+"}
SYMBOLS = "#*$%&|<>"
COMMON_WORDS = 50
#: Summaries of words that are merged at a time for each language, before one task merges the results.
MERGED_APART = 64


def text_measures(text: Column) -> Column:
    """A struct of counts for one text; see ``quality_rules`` for the first ones.

    Takes time and memory in proportion to the text (and its logarithm).
    """
    whole = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(whole, SPACES), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD))
    classes, rest = _class_counts(whole)
    spaces = F.get(classes, F.lit(list(CLASSES).index("space")))
    return F.struct(
        (F.length(whole) - spaces).cast("long").alias("word_chars"),
        (F.length(rest) - F.length(F.translate(rest, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        let(words, lambda x: F.struct(F.size(x).cast("long").alias("n"), _repeated_words(x).alias("repeated"))).alias("words"),
        classes.alias("classes"))


def _class_counts(text: Column) -> tuple[Column, Column]:
    """Characters in each class, those in none last; and what is in none, all symbols included."""
    counts, rest = [], text
    for pattern in CLASSES.values():
        less = F.regexp_replace(rest, pattern, "")
        counts, rest = [*counts, F.length(rest) - F.length(less)], less
    return F.array(*counts, F.length(rest)).cast("array<double>"), rest


def _repeated_words(words: Column) -> Column:
    """Words inside windows of three words that occur twice or more."""
    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.xxhash64(
        w, F.get(words, i + 1), F.get(words, i + 2)))
    # Most texts repeat no window and need no sorting.
    return let(windows, lambda x: F.when(F.size(F.array_distinct(x)) == F.size(x), F.lit(0)).otherwise(
        _covered(_repeated_places(x)))).cast("long")


def _repeated_places(windows: Column) -> Column:
    """Places of the values that occur twice or more."""
    placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("window"), i.alias("at"))))
    same = lambda x, other: F.coalesce(x["window"] == other["window"], F.lit(False))
    return let(placed, lambda x: F.filter(
        F.transform(x, lambda w, k: F.when(same(w, F.get(x, k - 1)) | same(w, F.get(x, k + 1)), w["at"])),
        lambda at: at.isNotNull()))


def _covered(places: Column) -> Column:
    """Words in the windows of three that begin at these places."""
    return let(F.sort_array(places), lambda at: F.aggregate(
        F.transform(at, lambda p, k: F.least(F.coalesce(F.get(at, k + 1) - p, F.lit(3)), F.lit(3))),
        F.lit(0), lambda total, x: total + x))


def _divergence(p: Column, q: Column) -> Column:
    """What a histogram bar with shares p and q adds to the Jensen-Shannon divergence (base 2)."""
    part = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
    return (part(p) + part(q)) / 2


def quality_rules(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    max_class_distance: float = 0.3, max_word_distance: float = 0.5, min_words: int = 50,
    max_foreign: float = 0.9, min_expected: int = 36,
) -> DataFrame:
    """One row per row of ``docs``: id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, class_distance, word_distance, foreign.

    ``n_symbols`` counts ``#*$%&|<>``, ``n_dup_lines`` the lines that repeat an
    earlier one, ``n_repeat_words`` the words in three-word windows that occur
    twice or more. A document fails at once with fewer than 50 words or more
    than half of them repeated. Otherwise it is kept unless a histogram is too
    far from its language's. With fewer than ``min_words`` words both distances
    are null. Documents without a language are compared with each other. A null
    text has no words.

    ``foreign`` is the word distance divided by that of a text without any common
    word. A document fails above ``max_foreign``. It is null without a language,
    or if a text of that length has fewer than ``min_expected`` common words on
    average: chance alone may then explain the distance.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(lang_col), F.lit("")).alias("lang"),
                       F.col(text_col).alias("text"))
    measures = written(rows.select("id", "lang", F.xxhash64("text").alias("text_key"),
                                   text_measures(F.col("text")).alias("m")).select("id", "lang", "text_key", "m.*"), "measures")

    words = rows.select("id", "lang", F.xxhash64("text").alias("text_key"), F.explode(F.split(F.lower("text"), SPACES)).alias("word"))
    summaries = words.filter("word <> ''").withColumn("part", F.spark_partition_id() % MERGED_APART).groupBy("lang", "part").agg(
        F.expr("approx_top_k_accumulate(word, 20000)").alias("summary"))
    common = written(summaries.groupBy("lang").agg(
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(summary, 20000), {COMMON_WORDS})").alias("top")).select(
        "lang", F.explode("top.item").alias("word")), "common-words")
    used = written(words.join(common, ["lang", "word"]).groupBy("id", "text_key", "lang", "word").agg(
        F.count(F.lit(1)).alias("uses")), "common-word-uses")

    sums = [F.sum(F.get("classes", F.lit(i))).alias(f"c{i}") for i in range(len(CLASSES) + 1)]
    by_lang = measures.groupBy("lang").agg(F.sum("words.n").alias("lang_words"), *sums).select(
        "lang", "lang_words", F.array(*[f"c{i}" for i in range(len(sums))]).alias("lang_classes"))
    by_lang = written(by_lang, "language-classes")
    shares = written(used.groupBy("lang", "word").agg(F.sum("uses").alias("uses")).join(by_lang, "lang").select(
        "lang", "word", (F.col("uses") / F.col("lang_words")).alias("q")), "word-shares")
    q_common = shares.groupBy("lang").agg(F.sum("q").alias("q_common"))

    judged = measures.filter(F.col("words.n") >= min_words).select("id", "text_key", F.col("words.n").alias("n")).distinct()
    p = F.col("uses") / F.col("n")
    found = used.join(judged, ["id", "text_key"]).join(shares, ["lang", "word"]).groupBy("id", "text_key").agg(
        F.sum(_divergence(p, F.col("q"))).alias("known"), F.sum(p).alias("p_used"), F.sum("q").alias("q_used"))

    joined = measures.join(by_lang, "lang").join(q_common, "lang", "left").join(found, ["id", "text_key"], "left")
    zero = lambda name: F.coalesce(name, F.lit(0.0))
    rest = _divergence(1 - zero("p_used"), 1 - zero("q_common"))
    # Common words that the document lacks add half their share each.
    word_distance = F.sqrt(F.greatest(zero("known") + (zero("q_common") - zero("q_used")) / 2 + rest, F.lit(0.0)))
    without_any = F.sqrt(zero("q_common") / 2 + _divergence(F.lit(1.0), 1 - zero("q_common")))
    total = lambda name: reduce(Column.__add__, [F.get(name, F.lit(i)) for i in range(len(CLASSES) + 1)])
    class_distance = F.sqrt(F.greatest(reduce(Column.__add__, [
        _divergence(F.get("classes", F.lit(i)) / total("classes"), F.get("lang_classes", F.lit(i)) / total("lang_classes"))
        for i in range(len(CLASSES) + 1)]), F.lit(0.0)))
    n, long_enough = F.col("words.n"), F.col("words.n") >= min_words
    failed = (n < 50) | (100 * F.col("words.repeated") > 50 * n)
    return joined.select(
        F.col("id").alias(id_col), n.alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
        F.col("words.repeated").alias("n_repeat_words"), failed.alias("base_failed"),
        F.when(long_enough, class_distance).alias("class_distance"), F.when(long_enough, word_distance).alias("word_distance"),
        F.when(long_enough & (F.col("lang") != "") & (n * F.col("q_common") >= min_expected), word_distance / without_any).alias("foreign"),
    ).withColumn("kept", ~F.col("base_failed")
                 & (F.coalesce("class_distance", F.lit(0.0)) <= max_class_distance)
                 & (F.coalesce("word_distance", F.lit(0.0)) <= max_word_distance)
                 & (F.coalesce("foreign", F.lit(0.0)) <= max_foreign))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_rules(table(spark, base, "documents"))
