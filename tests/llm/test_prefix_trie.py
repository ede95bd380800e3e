"""The prefix trie against one made turn by turn. All conversations are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from airtrace.llm import digests, prefix_trie

TURNS = "conv_id long, turn int, role string, text string, depth string, keys int"


def made_up(seed=3, n=150):
    """Few different turns, so that conversations share openings; copies, nulls, a deep and a hot conversation."""
    draw, rows = random.Random(seed), []
    for conv in range(n):
        for turn in range(draw.choice([1, 2, 3, 6])):
            rows.append((conv, turn, draw.choice(["user", None]), draw.choice(["hello", "", None, "bye 🙂"]), "x", 1))
    rows += [(n + c, t, "user", "again", "x", 1) for c in range(60) for t in range(2)]
    rows += [(n + 60 + c, t, "user", f"deep {t}", "x", 1) for c in range(2) for t in range(70 - c)]
    return rows + [(n + 62, None, "user", "hello", "x", 1), (n + 62, 0, "bot", "x" * 100_000, "x", 1), (None, 0, "a", "b", "x", 1)]


def expected(rows, silent=()):
    convs = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: tuple(t[2:] for t in sorted(own)) for c, own in convs.items()} | {c: () for c in silent}
    members = defaultdict(list)
    for c, own in turns.items():
        for d in range(len(own) + 1):
            members[own[:d]].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, ids in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += children[node] == 0
            saved[node[:d]] += (len(ids) - 1) * len(node[-1][1]) if node else 0
    return sorted((len(n), min(members[n[:-1]]) if n else -1, min(ids), len(ids), children[n], leaves[n], saved[n])
                  for n, ids in members.items())


@pytest.mark.parametrize("stretch, last", [(50_000, 100_000), (7, 100_000), (5, 40)])
def test_nodes_equal_those_found_turn_by_turn(spark, monkeypatch, stretch, last):
    monkeypatch.setattr(prefix_trie, "STRETCH", stretch)
    monkeypatch.setattr(prefix_trie, "LAST", last)
    rows = made_up()
    ids = spark.createDataFrame([(9_000,), (9_001,), (0,), (None,)], "conv_id long")
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS), ids)
    got = sorted((r["depth"], -1 if r["parent_conv_id"] is None else r["parent_conv_id"], r["conv_id"], r["n_convs"],
                  r["n_children"], r["n_leaves"], r["saved_chars"]) for r in nodes.collect())
    assert got == expected(rows, silent=[9_000, 9_001])
    known = {(r["node_a"], r["node_b"]): r["depth"] for r in nodes.collect()}
    assert len(known) == len(got)
    assert {r["conv_id"]: known[r["node_a"], r["node_b"]] for r in ends.collect()}[9_000] == 0


def test_no_conversations_make_no_nodes(spark):
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame([], TURNS))
    assert nodes.count() == 0 and ends.count() == 0


def test_long_id_lists_are_hashed_in_order(spark):
    rows = spark.range(5_000).select((F.col("id") % 3).alias("k"), (F.col("id") - 700).alias("n"))
    got = {r["k"]: r["digest"] for r in digests.id_list_digests(rows, ["k"], "n").collect()}
    assert got == {k: digests.sha256(",".join(str(n - 700) for n in range(k, 5_000, 3)).encode()).hexdigest() for k in range(3)}
