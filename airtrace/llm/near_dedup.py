"""Near duplicates by b-bit MinHash.

Documents with the same set of word shingles form a class, and the one with
the smallest id stands for it. Bands of MinHash minima propose pairs of such
documents. Two low bits of each minimum, packed into a few numbers, estimate
the similarity of a pair by counting equal bits, corrected for bits that are
equal by chance; what could pass is confirmed on the full shingle sets.

No bucket is expanded into all its pairs. First each member is compared with
the bucket's hub, the member that shares most buckets with others; in a group
of copies that were each changed a little, this is the original or close to it.
Most of a large group is then connected, and only members that are still in
different components are compared with each other, which completes the result:
a pair within one component would add nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrace.llm.common import map_slices, table, written
from airtrace.llm.components import connected_components
from airtrace.llm.shingles import MinHash, WordNumbers, shingle_set

#: 64 bands of 6 minima miss a pair with a similarity of 0.8 once in 3e8 times.
BANDS, ROWS = 64, 6
#: An estimate from 384 two-bit values has a standard deviation of 0.025 near 0.8, one from 2048 values 0.011.
COARSE, COARSE_MARGIN = BANDS * ROWS, 0.14
FINE, FINE_MARGIN = 2048, 0.055


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: id, n_shingles, component_id, kept.

    Documents are linked if 100 * |intersection| >= percent * |union| of their
    shingle sets. ``component_id`` is the smallest id that links lead to. A
    null text or one without words is linked with nothing, and a text with
    fewer words than a shingle is one shingle. Rows that repeat an id stand
    for one document. ``percent`` should be 70 or more: below, bands miss pairs.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = written(map_slices(
        rows, _sketcher(shingle_words), "id long, n long, same binary, bands array<long>, bits array<long>"), "sketches")
    classes = sketches.filter("n > 0 AND id IS NOT NULL").groupBy("same").agg(
        F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"))
    classes = written(classes, "classes")
    heads = sketches.join(classes.select("same", F.col("node").alias("id")), ["same", "id"], "left_semi").dropDuplicates(["id"])

    keys = heads.select("id", F.explode("bands").alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    members = written(keys.join(shared, "bucket"), "bucket-members")
    wanted = written(members.groupBy("id").agg(F.sum("size").alias("met")), "bucket-documents")
    hubs = members.join(wanted, "id").groupBy("bucket").agg(
        F.max(F.struct("met", -F.col("id"))).getField("col2").alias("hub"))
    stars = written(members.join(written(hubs, "hubs"), "bucket").select((-F.col("hub")).alias("a"), F.col("id").alias("b"))
                    .filter("a <> b").distinct(), "stars")
    sets = written(map_slices(
        rows.join(wanted.select("id"), "id").join(heads.select("id", "same"), "id"),
        _set_maker(shingle_words), "id long, shingles array<long>, fine array<long>").dropDuplicates(["id"]), "shingle-sets")
    bits = written(heads.join(sets.select("id", "fine"), "id").select("id", "n", "bits", "fine", "bands"), "low-bits")

    links = _confirmed(_likeliest(stars, bits, percent), sets, percent)
    parts = connected_components(links)
    more = _confirmed(_across(members, parts, bits, percent), sets, percent)
    parts = connected_components(links.unionByName(more)) if not more.isEmpty() else parts

    found = written(classes.join(parts, "node", "left").select(
        "same", F.coalesce("component", "node").alias("component")), "components")
    component = F.coalesce("component", "id")
    return sketches.select("id", "n", "same").join(found, "same", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"))


def set_key(shingles: np.ndarray) -> bytes:
    """Tells shingle sets apart."""
    return blake2b(shingles.tobytes(), digest_size=16).digest()


def _sketcher(size: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers, hashes = WordNumbers(), MinHash(BANDS, ROWS)
        for batch in batches:
            n, same, bands, bits = [], [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text, size, numbers)
                n.append(len(shingles))
                minima = hashes.minima(shingles) if len(shingles) else None
                same.append(set_key(shingles) if len(shingles) else None)
                bands.append(None if minima is None else hashes.band_keys(minima))
                bits.append(None if minima is None else hashes.low_bits(minima))
            yield pd.DataFrame({"id": batch["id"], "n": n, "same": same, "bands": bands, "bits": bits})

    return sketch


def _set_maker(size: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers, hashes = WordNumbers(), MinHash(FINE, 1, seed=8)
        for batch in batches:
            sets = [shingle_set(text, size, numbers) for text in batch["text"]]
            own = [set_key(x) == bytes(y) for x, y in zip(sets, batch["same"])]
            fine = [hashes.low_bits(hashes.minima(x)) if len(x) else None for x in sets]
            made = pd.DataFrame({"id": batch["id"], "shingles": [x.view(np.int64) for x in sets], "fine": fine})
            yield made[np.array(own, bool)]

    return make


def estimated_similarity(a: Column, b: Column, values: int) -> Column:
    """Similarity from packed pairs of low bits, less the quarter that is equal by chance."""
    half = -(-values // 64)
    differs = lambda i: F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))
    differ = sum((F.bit_count(differs(i).bitwiseOR(differs(i + half))) for i in range(half)), F.lit(0))
    return 1 - differ / values / 0.75


def _sketches(bits: DataFrame, side: str) -> DataFrame:
    """The columns under names for one side of a pair."""
    return bits.select([F.col(c).alias(side if c == "id" else c if c == "bucket" else f"{c}_{side}") for c in bits.columns])


def _could_link(percent: int) -> Column:
    """Whether the sizes and low bits of a and b allow a link."""
    coarse = estimated_similarity(F.col("bits_a"), F.col("bits_b"), COARSE)
    fine = estimated_similarity(F.col("fine_a"), F.col("fine_b"), FINE)
    return ((100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
            & (coarse >= percent / 100 - COARSE_MARGIN) & (fine >= percent / 100 - FINE_MARGIN))


def _likeliest(pairs: DataFrame, bits: DataFrame, percent: int) -> DataFrame:
    """For each b of the pairs (a, b) the a that is most similar by the low bits, if any could link."""
    estimate = estimated_similarity(F.col("fine_a"), F.col("fine_b"), FINE)
    scored = pairs.join(_sketches(bits, "a"), "a").join(_sketches(bits, "b"), "b").filter(_could_link(percent))
    return scored.groupBy("b").agg(F.max(F.struct(estimate, -F.col("a"))).getField("col2").alias("a")).select(
        (-F.col("a")).alias("a"), "b")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    side = lambda x: sets.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - both
    return written(pairs.join(side("a"), "a").join(side("b"), "b").filter(
        100 * both >= percent * union).select("a", "b"), "confirmed-links")


def _across(members: DataFrame, parts: DataFrame, bits: DataFrame, percent: int) -> DataFrame:
    """Pairs of one bucket that could link and are in different components so far.

    Members of a bucket's largest component are never compared with each other.
    """
    placed = written(members.join(parts.withColumnRenamed("node", "id"), "id", "left").select(
        "bucket", "id", F.coalesce("component", "id").alias("part")), "placed-members")
    counts = placed.groupBy("bucket", "part").agg(F.count(F.lit(1)).alias("members"))
    main = written(counts.groupBy("bucket").agg(
        F.max(F.struct("members", "part")).getField("part").alias("main"), F.count(F.lit(1)).alias("parts"))
        .filter("parts > 1").drop("parts"), "divided-buckets")
    divided = placed.join(main, "bucket").join(bits, "id")
    outside = _sketches(divided.filter("part <> main").drop("main"), "b")
    others = _sketches(divided.withColumn("is", F.col("part") == F.col("main")).drop("main"), "a")
    apart = F.col("is_a") | (F.col("part_a") < F.col("part_b"))
    # A pair may share many buckets and is taken from the first of them only.
    shared = F.zip_with("bands_a", "bands_b", lambda a, b: F.when(a == b, a))
    first = F.get(F.filter(shared, lambda x: x.isNotNull()), F.lit(0)) == outside["bucket"]
    return outside.join(others, (outside["bucket"] == others["bucket"]) & apart & _could_link(percent) & first).select("a", "b")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(table(spark, base, "documents"), shingle_words=2)
