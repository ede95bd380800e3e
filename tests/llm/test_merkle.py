"""The manifest against a tree built in one piece. All records are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from airtrace.llm import merkle
from airtrace.llm.digests import record_digest

RECORDS = "doc_id long, source string, text string, root string, place int"


def hashed(*values):
    return sha256("".join(values).encode()).hexdigest()


def record(*values):
    return hashed(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(leaves):
    """The root of the leaves and the siblings of each, level by level."""
    nodes, places, proofs = list(leaves), list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for i, place in enumerate(places):
            run = place // 3 * 3
            proofs[i] += [n for k, n in enumerate(nodes[run : run + 3]) if run + k != place]
        nodes, places = [hashed(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)], [p // 3 for p in places]
    return (nodes or [None])[0], proofs


@pytest.mark.parametrize("levels", [8, 2, 1])
def test_roots_and_proofs_equal_those_of_whole_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "SPAN", 3**levels)
    draw = random.Random(levels)
    rows = [(i, draw.choice(["hot", "hot", "é", "", None]), draw.choice(["a\nb", None, "", "ü" * 9]), "clash", 1) for i in range(230)]
    rows += [(230 + i, f"s{i:02}", "x" * 50_000, None, None) for i in range(11)] + [(None, "hot", "no id", None, 1), rows[5]]
    draw.shuffle(rows)
    docs = spark.createDataFrame(rows, RECORDS)
    changed = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.withColumn("leaf", record_digest(*map(F.col, ["doc_id", "source", "text"]))).withColumn(
        "now", record_digest(F.col("doc_id"), F.col("source"), changed)).drop("text")
    found = merkle.merkle_manifest(leaves, "source", ["doc_id"]).withColumns({
        "others": merkle.siblings(F.col("proof")), "folded": merkle.folded_root(F.col("now"), F.col("proof"))}).collect()

    by_source = {}
    for i, source, text, *_ in rows:
        by_source.setdefault(source, []).append((i is not None, i or 0, record(i, source, text)))
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    low = {s: tree([leaf for *_, leaf in sorted(by_source[s])]) for s in sources}
    root, top = tree([low[s][0] for s in sources])
    expected = sorted((leaf, low[s][0], root, "".join(own + up)) for s, up in zip(sources, top)
                      for (*_, leaf), own in zip(sorted(by_source[s]), low[s][1]))
    assert sorted((r["leaf"], r["subroot"], r["root"], r["others"]) for r in found) == expected
    assert all((r["folded"] == r["root"]) == (r["leaf"] == r["now"]) for r in found)
    assert any(r["leaf"] != r["now"] for r in found) and "place" in found[0]


def test_no_records_and_a_single_one(spark):
    docs = spark.createDataFrame([(1, None, None, None, None)], RECORDS).withColumn("leaf", F.lit("ab"))
    assert merkle.merkle_manifest(docs.limit(0), "source", ["doc_id"]).count() == 0
    only = merkle.merkle_manifest(docs, "source", ["doc_id"]).first()
    assert (only["subroot"], only["root"], only["proof"]) == ("ab", "ab", [])
