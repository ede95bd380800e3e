"""Merkle manifest of a dataset: one digest for all records, and a proof for each.

The records of a source are the leaves of a tree in which each run of three
neighbours has a parent; the roots of all sources are the leaves of a top tree.
Nodes are numbered from the leaves upwards, and a digest is a message to the node
that needs it. Messages wait in a priority queue ordered by the receiver's number,
so each node finds its children's digests at the head of the queue when its turn
comes. A second sweep in reverse hands each child the proof of its parent.

A task holds the queue of one block, eight levels of a tree above at most 6561
leaves. Between blocks the queue is Spark's sort, which spills to disk.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from airtrace.llm.common import written

#: Children of a node, levels that a task handles, and the leaves below them.
RUN, LEVELS = 3, 8
SPAN = RUN**LEVELS
#: Stands for the child's own digest in a step of its proof.
SELF = "*"
NODE_SCHEMA = "tree long, place long, size long, digest string"


def merkle_manifest(leaves: DataFrame, source: str, order: Sequence[str], digest: str = "leaf") -> DataFrame:
    """``leaves`` with subroot, root and proof.

    ``leaves`` has a hex digest for each record, the column ``source`` and those
    that ``order`` the records of a source, null first; ties go by digest, so
    repeated records are leaves too. subroot is the root of the source's tree, root
    that of all sources, ordered by UTF-8 bytes with null first. ``proof`` has a step
    for each level: the digests of a run, with a * in place of the one that is
    proved (see ``folded_root``). All columns of ``leaves`` are passed through, so
    leave out long texts. Without leaves there is no root.
    """
    kept = [c for c in leaves.columns if c not in {"subroot", "root", "proof"}]
    own = leaves.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(source).alias("source"),
                        F.coalesce(digest, F.lit("-")).alias("digest"))
    rows = _numbered(own, ["source"], [*[f"row.`{c}`" for c in order], "digest"]).drop("source")
    low = _folded(rows)
    top_rows = _numbered(low[-1].select(F.col("tree").alias("subtree"), "digest"), [], ["subtree"])
    top = _folded(top_rows)
    root = top[-1].first()

    steps = top[-1].select("tree", "place", F.array().cast("array<string>").alias("proof"))
    for nodes in reversed([top_rows, *top[1:-1]]):
        steps = _delivered(nodes, steps)
    steps = written(steps.select(
        F.col("subtree").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "proof"), "subroots")
    for nodes in reversed([rows, *low[1:-1]]):
        steps = _delivered(nodes, steps)
    return steps.select("row.*", "subroot", F.lit(root and root["digest"]).cast("string").alias("root"), "proof")


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a record's digest and its proof. It differs from the manifest's if the record does."""
    return F.aggregate(proof, leaf, lambda found, step: F.sha2(F.replace(step, F.lit(SELF), found), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof in order, joined."""
    return F.translate(F.array_join(proof, ""), SELF, "")


def _numbered(rows: DataFrame, trees: list[str], order: list[str]) -> DataFrame:
    """Add tree (a number for each value of ``trees``, in their order), place (from 0) and size (rows of the tree).

    Rows are sorted over all tasks, so a tree of any size is spread out. Places
    follow from the number of rows that each sorted part has of each tree.
    """
    parts = written(rows.repartitionByRange(*trees, *order).sortWithinPartitions(*trees, *order).withColumn(
        "at", F.monotonically_increasing_id()), "sorted-leaves")
    runs = parts.groupBy(*trees, F.shiftright("at", 33).alias("part")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = W.partitionBy(*trees)
    before = F.coalesce(F.sum("rows").over(tree.orderBy("first").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("part", *[F.col(c).alias("of") for c in trees], "first", before.alias("before"),
                       F.min("first").over(tree).alias("tree"), F.sum("rows").over(tree).alias("size"))
    same = F.shiftright("at", 33) == F.col("part")
    for c in trees:
        same &= F.col(c).eqNullSafe(F.col("of"))
    return parts.join(runs, same).select(*rows.columns, "tree", (F.col("at") - F.col("first") + F.col("before")).alias("place"), "size")


def _folded(leaves: DataFrame) -> list[DataFrame]:
    """The nodes (tree, place, size, digest) of every eighth level, from the leaves up to the roots."""
    tables = [leaves.select("tree", "place", "size", "digest")]
    largest = tables[0].agg(F.max("size")).first()[0] or 0
    while largest > 1 or len(tables) == 1:
        block = F.floor(F.col("place") / SPAN).alias("block")
        tables.append(written(tables[-1].groupBy("tree", block).applyInArrow(_top_of_block, NODE_SCHEMA), "tree-nodes"))
        largest = -(-largest // SPAN)
    return tables


def _delivered(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with the proof of the node above their block, led on to each, and its subroot if it has one."""
    handed = [c for c in above.columns if c == "subroot"]
    columns = [*nodes.schema.fields, *[StructField(c, StringType()) for c in handed], StructField("proof", ArrayType(StringType()))]

    def deliver(own: pa.Table, upper: pa.Table) -> pa.Table:
        own = own.sort_by("place")
        for c in handed:
            own = own.append_column(c, pa.array([upper[c][0].as_py()] * len(own), pa.string()))
        steps = _proofs(own["digest"].to_pylist(), _height(own["size"][0].as_py()), upper["proof"][0].as_py())
        return own.append_column("proof", pa.array(steps, pa.list_(pa.string())))

    return nodes.groupBy("tree", F.floor(F.col("place") / SPAN)).cogroup(above.groupBy("tree", "place")).applyInArrow(
        deliver, StructType(columns))


def _height(size: int) -> int:
    """Levels that a block of a tree with ``size`` leaves has above its own."""
    height = 0
    while size > 1 and height < LEVELS:
        size, height = -(-size // RUN), height + 1
    return height


def _top_of_block(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("place")
    size = nodes["size"][0].as_py()
    runs, top = _sweep(nodes["digest"].to_pylist(), _height(size))
    return pa.table({"tree": nodes["tree"][:1], "place": [nodes["place"][0].as_py() // SPAN], "size": [-(-size // SPAN)], "digest": [top]})


def _sweep(digests: list[str], height: int) -> tuple[list[tuple[int, int, list[str]]], str]:
    """The runs of a block as (parent's number, first child's number, digests), from the leaves up, and the top digest."""
    runs, width, start, top = [], len(digests), 0, digests[0]
    queue = [(width + i // RUN, i, digest) for i, digest in enumerate(digests)] if height else []
    for level in range(height):
        above = start + width
        wider = -(-width // RUN)
        for parent in range(above, above + wider):
            messages = []
            while queue and queue[0][0] == parent:
                messages.append(heapq.heappop(queue))
            children = [digest for _, _, digest in messages]
            top = sha256("".join(children).encode()).hexdigest()
            runs.append((parent, messages[0][1], children))
            if level + 1 < height:
                heapq.heappush(queue, (above + wider + (parent - above) // RUN, parent, top))
        start, width = above, wider
    return runs, top


def _proofs(digests: list[str], height: int, upper: list[str]) -> list[list[str]]:
    """The proof of each leaf of a block, given that of the node at its top."""
    runs, _ = _sweep(digests, height)
    proofs = {runs[-1][0] if runs else 0: upper}
    for parent, first, children in reversed(runs):
        rest = proofs.pop(parent)
        for i in range(len(children)):
            proofs[first + i] = ["".join([*children[:i], SELF, *children[i + 1 :]]), *rest]
    return [proofs[i] for i in range(len(digests))]
