"""Mixing sources to target weights by Sainte-Lague apportionment.

The mix is made of blocks with an equal number of words. Sources get whole
blocks by the highest quotients target / (2k + 1); the blocks of a source are
dealt to its shards in the same way. Within a shard the documents stand in a
seeded order, cut into blocks, and the shard's quota takes the first blocks,
going round again where it exceeds what the shard holds.

A shard holds a bounded number of words, so a source of any size is spread
over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from airtrace.llm.common import table, word_count, written


def source_targets(sizes: DataFrame, weights: Sequence[float], ceiling: float) -> DataFrame:
    """Target of each source from rows of (source, source_size).

    Sources take the weights in turn, by code point with null last, and share
    the sum of all sizes. No target exceeds ``ceiling`` times its source; the
    excess goes to the others by weight. Has one row per source throughout.
    """
    turn = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))).withColumn(
        "most", F.col("source_size") * float(ceiling))
    # Sources reach their ceiling in this order. ``rise`` is the level (words for a
    # weight of 1) if all before a row are full; the highest is the one that holds.
    filling = W.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = filling.rowsBetween(W.unboundedPreceding, -1), filling.rowsBetween(0, W.unboundedFollowing)
    rise = ((F.sum("source_size").over(W.partitionBy()) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
            / F.sum("weight").over(after))
    level = F.max("rise").over(W.partitionBy())
    return weighted.withColumn("rise", rise).select(
        "source", "source_size", F.least("most", level * F.col("weight")).alias("target"))


def apportion(parties: DataFrame, claim: str, seats: str, within: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``quota``: the seats of each party under the highest quotients claim / (2k + 1).

    ``seats`` is the number to give in each group ``within``; ties go by
    ``order``. A party surely has all but a few of its seats, so only quotients
    near the last seat are compared: about three for each party.
    """
    group = W.partitionBy(*within)
    share = F.col(claim) / F.sum(claim).over(group)
    slack = F.count(F.lit(1)).over(group) / 2
    held = F.greatest(F.floor(share * (F.col(seats) - slack) - 0.5), F.lit(0)).cast("long")
    most = F.ceil(share * (F.col(seats) + slack) + 0.5).cast("long")
    bounded = parties.withColumns({"_held": F.coalesce(held, F.lit(0)), "_most": F.coalesce(most, F.lit(0))})
    bounded = bounded.withColumn("_open", F.col(seats) - F.sum("_held").over(group))
    rival = F.explode_outer(F.when((F.col(claim) > 0) & (F.col("_most") > F.col("_held")),
                                   F.sequence("_held", F.col("_most") - 1)))
    quotients = bounded.withColumn("_k", rival).withColumn("_quotient", F.col(claim) / (2 * F.col("_k") + 1))
    place = F.row_number().over(group.orderBy(
        F.col("_quotient").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in order]))
    won = F.col("_quotient").isNotNull() & (F.col("_place") <= F.col("_open"))
    return quotients.withColumn("_place", place).groupBy(*parties.columns).agg(
        (F.first("_held") + F.count(F.when(won, 1))).alias("quota"))


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: Sequence[float] = (5, 2, 1), ceiling: float = 3, block_words: int = 50,
    shard_words: int = 1_000_000, seed: int = 42,
) -> DataFrame:
    """One row per row of ``docs``: id, source, size, source_size, target, taken.

    ``taken`` is the number of the document's words in the mix, repeats
    counted, at most ``ceiling`` times its size. A text that is null or has no
    word has size 0 and gives nothing. Null is a source of its own. Repeated
    rows each count. The same rows and seed give the same mix.
    """
    sizes = written(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")),
        "mix-sizes")
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, ceiling)
    blocks = F.round(F.sum("target").over(W.partitionBy()) / block_words).cast("long")
    targets = written(
        apportion(targets.withColumn("blocks", blocks), "target", "blocks", [], ["source"])
        .withColumn("shards", F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1)))
        .drop("blocks"), "mix-targets")
    place = F.xxhash64(F.lit(seed), F.col("id"))
    dealt = sizes.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop(
        "s").withColumn("shard", F.pmod(place, F.col("shards")))
    cells = dealt.groupBy("source", "shard", F.col("quota").alias("source_quota")).agg(
        F.sum("size").alias("shard_size"))
    cells = written(apportion(cells, "shard_size", "source_quota", ["source"], ["shard"]), "mix-quotas").select(
        F.col("source").alias("s"), F.col("shard").alias("c"), "shard_size",
        F.least(F.col("quota") * block_words, F.floor(F.col("shard_size") * float(ceiling))).alias("words"))
    order = W.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), F.col("id")), "id", "size")
    start = F.sum("size").over(order.rowsBetween(W.unboundedPreceding, 0)) - F.col("size")
    rounds = F.when(F.col("shard_size") > 0, F.floor(F.col("words") / F.col("shard_size"))).otherwise(0)
    last = F.col("words") - F.col("rounds") * F.col("shard_size") - F.col("start")
    return (
        dealt.drop("quota", "shards")
        .join(cells, F.col("source").eqNullSafe(F.col("s")) & (F.col("shard") == F.col("c")))
        .withColumn("start", start).withColumn("rounds", rounds)
        .select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
                (F.col("rounds") * F.col("size") + F.greatest(F.lit(0), F.least(last, "size")))
                .cast("long").alias("taken")))


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """How many words the mix takes from each document."""
    return mix_sources(table(spark, base, "documents")).drop("source")
