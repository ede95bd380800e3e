"""Logged conversations as training text, without snapshots of longer ones.

A chat service may log a conversation again after every turn. Each turn gets a
rolling hash of the conversation up to it; a conversation whose whole hash is
found within a longer one is a snapshot of it and is left out by an anti-join.
Only what remains is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from airtrace.llm.common import table, written

PREFIX = ["n_turns", "hash_a", "hash_b"]
#: The marks around a turn. Where a text has one itself, a space breaks it up.
BEGIN, END = "<|im_start|>", "<|im_end|>"


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """One row for each distinct conversation that no longer one begins with:
    conv_id, n_turns, n_copies, from rows of conv_id, turn, role, text.

    Of equal conversations the smallest id stays. Turns go by number; rows that
    repeat a turn whole count once, and different rows under one number go by
    role and text. Null differs from empty text.
    """
    rows = _ordered(turns)
    so_far = W.partitionBy("conv_id").orderBy("place").rowsBetween(W.unboundedPreceding, 0)
    turn = [F.coalesce("role", F.lit("\0")), F.coalesce("text", F.lit("\0"))]
    prefixes = written(rows.select(
        "conv_id", F.col("place").alias("n_turns"),
        F.bit_xor(F.xxhash64("place", *turn)).over(so_far).alias("hash_a"),
        F.bit_xor(F.xxhash64(F.lit("b"), *turn, "place")).over(so_far).alias("hash_b"),
        F.lead("place").over(W.partitionBy("conv_id").orderBy("place")).isNull().alias("whole")), "prefixes")
    whole = prefixes.filter("whole").groupBy(*PREFIX).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies"))
    begun = prefixes.filter("NOT whole").select(*PREFIX).distinct()
    return whole.join(begun, PREFIX, "left_anti").select("conv_id", F.col("n_turns").cast("long"), "n_copies")


def _ordered(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", "turn", "role", "text").filter("conv_id IS NOT NULL").distinct().withColumn(
        "place", F.row_number().over(W.partitionBy("conv_id").orderBy("turn", "role", "text")))


def rendered(role: Column, text: Column) -> Column:
    """One turn between its marks. A null role is ``unknown``."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|(im_(?:start|end)\|>)", "< |$1")
    return F.concat(F.lit(BEGIN), F.coalesce(role, F.lit("unknown")), F.lit("\n"), plain, F.lit(END + "\n"))


def format_chats(turns: DataFrame) -> DataFrame:
    """``maximal_conversations`` with the rendered ``text`` of each."""
    kept = written(maximal_conversations(turns), "conversations")
    texts = _ordered(turns.join(kept.select("conv_id"), "conv_id", "left_semi")).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("place", rendered(F.col("role"), F.col("text")).alias("text")))).alias("turns"))
    return kept.join(texts, "conv_id").select(
        "conv_id", "n_turns", "n_copies", F.array_join("turns.text", "").alias("text"))


def training_chats(spark: SparkSession, base: str) -> DataFrame:
    """Every logged conversation that is no snapshot of a longer one, as training text."""
    return format_chats(table(spark, base, "conversations"))
