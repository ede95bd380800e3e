"""Exact duplicates by deterministic block naming.

A text, with each run of spaces made one space, is cut into blocks of a fixed
number of bytes. Sorting the distinct blocks gives each an integer name; then
adjacent pairs of names are named in the same way, again and again, until one
name is left for each text. Names stand for content, not for a hash of it, so
two texts share their last name only if they are equal.

Only distinct blocks are shuffled whole: copies are removed before the
shuffle, and a group of copies, however large, moves narrow rows only.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrace.llm.common import SPACES, table, written

KEY = ["id", "sha"]


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    block_bytes: int = 4096, digest: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """One row per document: id, keep_id, group_size, kept, text_sha256.

    ``keep_id`` is the smallest id of the documents with an equal text. A null
    text counts as empty, and all empty texts are equal. Rows that repeat both
    id and text count once; an id with two texts gives a row for each. A null
    id stays null and keeps its place only in a group without other ids.
    ``digest`` finds a block's name faster; blocks that share a digest are told
    apart by their content.
    """
    blocks = _blocks(docs, id_col, text_col, block_bytes).withColumn("digest", digest("block"))
    names = written(_named(blocks.select("digest", "block").distinct(), ["digest", "block"])
                    .drop("block"), "block-names")
    shared = names.groupBy("digest").count().filter("count > 1").select("digest")
    level = blocks.drop("block").join(names.join(shared, "digest", "left_anti"), "digest").drop("digest")
    if not shared.isEmpty():
        unclear = blocks.join(shared, "digest", "left_semi").drop("digest")
        own = _named(unclear.select("block").distinct(), ["block"]).withColumn("name", -1 - F.col("name"))
        level = level.unionByName(unclear.join(own, "block").drop("block"))
    level = written(level.withColumn("left_over", F.col("n")), "blocks")

    done = [level.filter("left_over = 1")]
    longest = level.agg(F.max("n")).first()[0] or 1
    while longest > 1:
        level = _named_pairs(level.filter("left_over > 1"))
        done.append(level.filter("left_over = 1"))
        longest = (longest + 1) // 2
    whole = reduce(DataFrame.unionByName, done).select(*KEY, "n", "name").distinct()
    groups = written(whole.groupBy("n", "name").agg(
        F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "copy-groups")
    return whole.join(groups, ["n", "name"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"))


def _blocks(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """Rows of id, sha (of the text), n (blocks of the text), i, block."""
    text = F.coalesce(F.regexp_replace(F.col(text_col), SPACES, " "), F.lit(""))
    whole = docs.select(F.col(id_col).alias("id"), text.cast("binary").alias("bytes"))
    counted = whole.select(
        "id", F.unhex(F.sha2("bytes", 256)).alias("sha"), "bytes",
        F.greatest(F.ceil(F.octet_length("bytes") / size), F.lit(1)).cast("int").alias("n"))
    return counted.select("id", "sha", "n", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.col("n") - 1),
        lambda i: F.substring(F.col("bytes"), i * size + 1, F.lit(size)))).alias("i", "block"))


def _named(distinct: DataFrame, columns: list[str]) -> DataFrame:
    """An integer ``name`` for each distinct row, from its place in sorted partitions.

    The order makes a task that runs again give the same names.
    """
    return distinct.sortWithinPartitions(*columns).withColumn("name", F.monotonically_increasing_id())


def _named_pairs(level: DataFrame) -> DataFrame:
    """The next level: neighbours joined in pairs, each pair under a new name."""
    side = lambda odd: F.min(F.when(F.col("i") % 2 == odd, F.col("name")))
    pairs = written(
        level.groupBy(*KEY, "n", ((F.col("left_over") + 1) / 2).cast("int").alias("left_over"),
                      F.shiftright("i", 1).alias("i"))
        .agg(side(0).alias("a"), F.coalesce(side(1), F.lit(-(2**63))).alias("b")), "pairs")
    names = written(_named(pairs.select("a", "b").distinct(), ["a", "b"]), "pair-names")
    return written(pairs.join(names, ["a", "b"]).drop("a", "b"), "named-pairs")


def duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Which documents repeat the text of another, and which of them stays."""
    return exact_duplicates(table(spark, base, "documents"))


DUPLICATE_DOCUMENTS_SQL = """
WITH t AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept, sha256(text) AS text_sha256
FROM t WINDOW w AS (PARTITION BY text)
"""
