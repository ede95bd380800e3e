"""Near duplicates among embeddings, by small-world graphs.

Equal vectors form a class first. The classes of each label are dealt to shards,
and each shard gets a graph whose search beam is widened until an audit passes.
Every vector then searches every shard of its label, one pair of shards to a task.
What a search proposes is confirmed by its cosine in double precision, and linked
vectors are united to components. Tasks return a row for each vector with links
instead of the links themselves, so a group of near copies is never written as pairs.

Each pair of shards is a task of its own: their number grows with the square of
the rows of a label, divided by that of ``shard_rows``.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrace.llm import small_world
from airtrace.llm.common import table, written
from airtrace.llm.components import connected_components

SHARD = ["label", "dims", "shard", "shards"]
#: Members of a node that are compared one by one; more are compared as a matrix of at most so many cosines.
FEW, CELLS = 32, 1 << 22


def near_vectors(
    vectors: DataFrame, threshold: float = 0.93, closeness: float = 0.97, shard_rows: int = 20_000,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """One row per row of ``vectors``: id, n_links, component_id, kept.

    Vectors of one label and length are linked if their cosine is ``threshold`` or
    more. n_links counts the other vectors that are linked directly, component_id is
    the smallest id that links lead to. Vectors without id or label, and those that
    are null, empty, zero or hold a null, NaN or infinity are linked with nothing. Ids
    should be unique; rows that repeat one share its links. ``closeness`` is the
    cosine from which a vector is no node of its own in a graph.
    """
    vector = F.col(vector_col).cast("array<double>")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & ~bad & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), vector.alias("vector"), usable.alias("usable"))
    same = [F.xxhash64("vector").alias("a"), F.xxhash64(F.lit("b"), "vector").alias("b")]
    classes = written(rows.filter("usable").groupBy("label", *same).agg(
        F.min(F.struct("id", "vector")).alias("first"), F.count(F.lit(1)).alias("copies")).select(
        "label", "a", "b", F.col("first.id").alias("node"), "first.vector", F.size("first.vector").alias("dims"), "copies"), "vector-classes")

    shards = classes.groupBy("label", "dims").agg(F.ceil(F.count(F.lit(1)) / shard_rows).cast("int").alias("shards"))
    dealt = classes.join(shards, ["label", "dims"]).withColumn("shard", F.pmod(F.xxhash64("node"), "shards").cast("int"))
    kind = classes.schema["label"].dataType.simpleString()
    worlds = written(dealt.select(*SHARD, "node", "vector", "copies").groupBy(*SHARD).applyInArrow(
        _builder(threshold, closeness), f"label {kind}, dims int, shard int, shards int, world binary"), "small-worlds")
    other = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    met = worlds.select("*", other.alias("other")).select(
        "label", "dims", F.least("shard", "other").alias("low"), F.greatest("shard", "other").alias("high"), "world")
    found = written(met.groupBy("label", "dims", "low", "high").applyInArrow(
        _meeting(threshold), "node long, links long, smallest long"), "linked-vectors")

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select(F.col("node").alias("a"), F.col("smallest").alias("b")))
    known = classes.select("label", "a", "b", "node", "copies").join(links, "node", "left").join(parts, "node", "left").select(
        "label", "a", "b", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "node").alias("component"))
    # Rows that are linked with nothing have no label here, so they meet no class.
    keyed = rows.select("id", F.when(F.col("usable"), F.col("label")).alias("label"), *same)
    component = F.coalesce("component", "id")
    return keyed.join(known, ["label", "a", "b"], "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def _builder(threshold: float, closeness: float) -> Callable[[pa.Table], pa.Table]:
    def build(rows: pa.Table) -> pa.Table:
        ids = rows["node"].to_numpy()
        vectors = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        world = small_world.build(vectors.astype(np.float32), closeness, threshold)
        graph = (world.reach, world.home, [(x.nodes.astype(np.int32), x.links.astype(np.int32)) for x in world.levels], world.beam)
        packed = pickle.dumps((ids, rows["copies"].to_numpy(), vectors, graph), protocol=5)
        return rows.select(SHARD).slice(0, 1).append_column("world", pa.array([packed], pa.binary()))

    return build


def _meeting(threshold: float) -> Callable[[pa.Table], pa.Table]:
    def meet(rows: pa.Table) -> pa.Table:
        shards = [pickle.loads(world.as_py()) for world in rows["world"]]
        counts, pairs = {}, []
        for own in shards:
            other = shards[0] if len(shards) == 1 or own is shards[1] else shards[1]
            linked = np.zeros(len(own[0]), np.int64)
            for query, near, number in _linked(own, other, threshold):
                pairs.append(np.stack([query, near]))
                np.add.at(linked, *number)
            counts |= zip(own[0][linked > 0].tolist(), linked[linked > 0].tolist())
        nodes, smallest = smallest_reachable(np.concatenate(pairs, axis=1)) if pairs else ([], [])
        return pa.table({"node": pa.array(nodes, pa.int64()), "links": pa.array([counts.get(n, 0) for n in map(int, nodes)], pa.int64()),
                         "smallest": pa.array(smallest, pa.int64())})

    return meet


def _linked(own: tuple, other: tuple, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]]:
    """Links from own vectors to those of the other shard: pairs of ids that connect them, and (places, linked vectors)."""
    (ids, _, vectors, _), (near_ids, copies, near_vectors, graph) = own, other
    reach, home, levels, beam = graph
    world = small_world.SmallWorld(near_vectors.astype(np.float32), reach, home, [small_world.Level(*x) for x in levels], beam)
    query, node = small_world.search(world, vectors.astype(np.float32))
    at_home = np.searchsorted(world.levels[0].nodes, home)
    members = np.argsort(at_home, kind="stable")
    first = np.searchsorted(at_home[members], np.arange(len(world.levels[0].nodes) + 1))
    size = np.diff(first)

    few = np.flatnonzero(size[node] <= FEW)
    for some in np.array_split(few, len(few) * FEW * vectors.shape[1] // CELLS + 1):
        each = size[node[some]]
        a = np.repeat(query[some], each)
        b = members[np.repeat(first[node[some]] - np.cumsum(each) + each, each) + np.arange(each.sum())]
        close = (np.einsum("pd,pd->p", vectors[a], near_vectors[b]) >= threshold) & (ids[a] != near_ids[b])
        yield ids[a[close]], near_ids[b[close]], (a[close], copies[b[close]])
    order = np.argsort(node, kind="stable")
    for many in np.unique(node[size[node] > FEW]):
        b = members[first[many] : first[many + 1]]
        a_all = query[order[np.searchsorted(node[order], many) : np.searchsorted(node[order], many, "right")]]
        for a in np.array_split(a_all, len(a_all) * len(b) // CELLS + 1):
            close = (vectors[a] @ near_vectors[b].T >= threshold) & (ids[a][:, None] != near_ids[b])
            yield *_connecting(close, ids[a], near_ids[b]), (a, close @ copies[b])


def _connecting(close: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect just what the links of a matrix connect, one for each of its rows and columns."""
    none = np.iinfo(np.int64).max
    of_a, of_b = a.copy(), b.copy()
    while True:
        new_a = np.minimum(of_a, np.where(close, of_b, none).min(axis=1, initial=none))
        new_b = np.minimum(of_b, np.where(close, new_a[:, None], none).min(axis=0, initial=none))
        if (new_a == of_a).all() and (new_b == of_b).all():
            break
        of_a, of_b = new_a, new_b
    linked_a, linked_b = close.any(axis=1), close.any(axis=0)
    return np.concatenate([a[linked_a], b[linked_b]]), np.concatenate([of_a[linked_a], of_b[linked_b]])


def smallest_reachable(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the pairs, and the smallest id that each is connected with."""
    ids = np.unique(pairs)
    a, b = np.searchsorted(ids, pairs)
    label = np.arange(len(ids))
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return ids, ids[label]
        label = new


def near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Groups of embeddings with the same label and nearly the same direction."""
    return near_vectors(table(spark, base, "embeddings"))
