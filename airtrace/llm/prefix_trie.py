"""Prefix trie of conversations, built by peeling off last turns.

Conversations that begin alike share the nodes of their first turns, so a model
has to read those turns only once. The conversations are sorted by their turns,
which puts all members of a node side by side. A task then takes a stretch of
them and descends from the greatest depth: conversations that end at a depth are
merged with the nodes that are left over from the depth below, each distinct
sequence becomes a node with its totals, its last turn is stripped, and what
remains is grouped again.

A node at the edge of a stretch may have members in the next one. Such nodes, one
for each turn of the first and the last conversation, are passed on with what they
hold so far and peeled again in a further pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from airtrace.llm.common import written

NODE = ["node_a", "node_b"]
#: What a node holds, in the order of the columns of the arrays below.
TOTALS = ["conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"]
PEELED = ("node_a long, node_b long, parent_a long, parent_b long, depth long, "
          + "".join(f"{c} long, " for c in TOTALS) + "keys array<long>, sizes array<long>")
#: Conversations that are peeled together, and edge nodes that one last task may take.
STRETCH, LAST = 50_000, 100_000


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and (conv_id, node_a, node_b): the node at which each conversation ends.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may list the
    conv_id of all conversations, for those without turns. A node stands for a
    distinct sequence of first turns, from the root without turns (depth 0):
    node_a and node_b identify it, conv_id is its smallest member, so its text is
    turn ``depth`` of that conversation. n_convs counts the conversations that
    begin with it, n_children its next turns, n_leaves the nodes without children
    in its subtree, and saved_chars the characters that need not be read again
    in its subtree, where texts of shared turns are read once.

    Turns go by number with null first, and turns that share a number in a fixed
    order. A null role or text counts as empty. Rows without conv_id are left out.
    Without any conversation there are no nodes.
    """
    paths = written(_paths(turns, conversations), "conversation-paths")
    end = [F.coalesce(F.try_element_at("keys", F.lit(i)), F.lit(0)).alias(c) for i, c in zip((-2, -1), NODE)]
    ends = paths.select("conv_id", *end)
    begun = F.min(F.struct("conv_id", "keys", "sizes"))
    zero = F.lit(0).cast("long")
    items = paths.select("*", *end).groupBy(*NODE).agg(begun.alias("first"), F.count(F.lit(1)).alias("n_convs")).select(
        "first.conv_id", "n_convs", zero.alias("n_children"), zero.alias("n_leaves"), zero.alias("saved_chars"),
        "first.keys", "first.sizes")
    done, stretch, whole = None, STRETCH, False
    while not whole:
        whole = done is not None and items.count() <= LAST
        dealt = items.coalesce(1) if whole else items.repartitionByRange("keys")
        peeled = written(dealt.sortWithinPartitions("keys").mapInArrow(_peeler(stretch, whole), PEELED), "trie-nodes")
        closed = peeled.filter("keys IS NULL").drop("keys", "sizes")
        done = closed if done is None else done.unionByName(closed)
        items, stretch = peeled.filter("keys IS NOT NULL").select(*TOTALS, "keys", "sizes"), 2 * stretch
    parents = done.select(F.col("node_a").alias("parent_a"), F.col("node_b").alias("parent_b"),
                          F.col("conv_id").alias("parent_conv_id"))
    return done.join(parents, ["parent_a", "parent_b"], "left").select(
        *NODE, "depth", "parent_conv_id", *TOTALS), ends


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, keys, sizes): two numbers for each sequence of first turns, and the length of each turn."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit("b"), text, role).alias("b"),
        F.length(text).cast("long").alias("size"))
    order = W.partitionBy("conv_id").orderBy("turn", "a", "b")
    so_far = W.partitionBy("conv_id").orderBy("place").rowsBetween(W.unboundedPreceding, 0)
    placed = hashed.withColumn("place", F.row_number().over(order)).select(
        "conv_id", "place", F.bit_xor(F.xxhash64("place", "a")).over(so_far).alias("a"),
        F.bit_xor(F.xxhash64("b", "place")).over(so_far).alias("b"), "size")
    paths = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "a", "b", "size"))).alias("turns"))
    if conversations is not None:
        known = conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
        paths = paths.join(known, "conv_id", "full")
    own = F.coalesce("turns", F.array().cast("array<struct<place:int,a:bigint,b:bigint,size:bigint>>"))
    return paths.select("conv_id", own.alias("turns")).select(
        "conv_id", F.flatten(F.transform("turns", lambda t: F.array(t.a, t.b))).alias("keys"), F.col("turns.size").alias("sizes"))


def _peeler(stretch: int, whole: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def peel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if not whole and sum(map(len, held)) >= stretch:
                yield from peel_stretch(pa.Table.from_batches(held), whole)
                held = []
        if sum(map(len, held)):
            yield from peel_stretch(pa.Table.from_batches(held), whole)

    return peel


def peel_stretch(items: pa.Table, whole: bool) -> Iterator[pa.RecordBatch]:
    """The nodes of sorted conversations, level by level. With ``whole`` no members lie outside."""
    lists = items["sizes"].combine_chunks()
    depths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    start = np.cumsum(depths) - depths
    sizes = lists.flatten().to_numpy(zero_copy_only=False)
    keys = items["keys"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, 2)
    own = np.column_stack([np.arange(len(items)), *[items[c].to_numpy() for c in TOTALS]])
    by_depth = np.argsort(depths, kind="stable")
    ended_at = np.searchsorted(depths[by_depth], np.arange(depths.max() + 2))
    left = own[:0]
    for depth in range(int(depths.max()), -1, -1):
        rows = np.concatenate([own[by_depth[ended_at[depth] : ended_at[depth + 1]]], left])
        left = rows[:0]
        if not len(rows):
            continue
        rows = rows[np.argsort(rows[:, 0], kind="stable")]
        last = start[rows[:, 0]] + depth - 1
        key = keys[last] if depth else np.zeros((len(rows), 2), np.int64)
        first = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]).any(axis=1)]))
        nodes, key, last = rows[first], key[first], last[first]
        nodes[:, 1] = np.minimum.reduceat(rows[:, 1], first)
        nodes[:, 2:] = np.add.reduceat(rows[:, 2:], first)
        edge = np.zeros(len(nodes), bool)
        for i in () if whole else (0, -1):
            if depths[i] >= depth:
                edge |= (key == keys[start[i] + depth - 1]).all(axis=1) if depth else True
        closed = ~edge
        nodes[closed & (nodes[:, 3] == 0), 4] = 1
        if depth:
            nodes[closed, 5] += (nodes[closed, 2] - 1) * sizes[last[closed]]
        yield _as_batch(depth, nodes, key, keys[last - 1] if depth > 1 else np.zeros_like(key), edge, start, keys, sizes)
        left = nodes[closed].copy()
        left[:, 3] = 1


def _as_batch(depth: int, nodes: np.ndarray, key: np.ndarray, parent: np.ndarray, edge: np.ndarray,
              start: np.ndarray, keys: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
    """Rows of ``PEELED``. Only nodes at an edge keep their path, for the next pass."""
    begin = [start[i] if at_edge else None for i, at_edge in zip(nodes[:, 0], edge)]
    path = lambda values: pa.array([None if s is None else values[s : s + depth].ravel() for s in begin], pa.list_(pa.int64()))
    columns = [*key.T, *(pa.array(side, mask=np.full(len(side), depth == 0)) for side in parent.T),
               np.full(len(nodes), depth), *nodes[:, 1:].T]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.int64()) if isinstance(c, np.ndarray) else c for c in columns] + [path(keys), path(sizes)],
        names=[field.split()[0] for field in PEELED.split(", ")])
