"""The corpus operators against brute force, round trips and held-out accuracy.

All texts and conversations here are made up for the tests.
"""

from __future__ import annotations

import heapq
import random
import re
import time
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from airtrace.llm import (
    chats, exact_dedup, html_text, language_id, licenses, mixing, near_dedup, pieces, quality, shingles, token_counts, vocabulary, wrappers)

DOCS = "doc_id long, text string, lang string, source string, id string, size int"
WORDS = [a + b for a in ("ka", "lo", "mi", "ter", "vu", "es") for b in ("n", "ra", "st", "", "dol", "i")]


def made_up(spark, seed=0, n=120):
    """Random texts with copies, near copies, nulls, spaces only, a long text and columns with clashing names."""
    draw, rows = random.Random(seed), []
    for i in range(n):
        text = " ".join(draw.choices(WORDS, k=draw.choice([1, 3, 40, 90])))
        if i % 5 == 4:
            text = rows[draw.randrange(i)][1] or text
        if i % 7 == 6:
            words = (rows[draw.randrange(i)][1] or text).split(" ")
            words[draw.randrange(len(words))] = "Changed"
            text = "\n".join(words)
        rows.append((i, text, "xx" if i % 2 else None, draw.choice(["a", "b", "hot", "hot", None]), "x", 1))
    rows += [(n, None, None, None, None, None), (n + 1, "", "xx", "a", "x", 2), (n + 2, " \t ", "xx", "a", "x", 2),
             (n + 3, "over " * 30_000, "xx", "b", "x", 2)]
    return spark.createDataFrame(rows, DOCS), rows


def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.mark.parametrize("clashes", [False, True])
def test_exact_duplicates_equal_grouping_by_text(spark, clashes):
    docs, rows = made_up(spark)
    few = lambda block: F.pmod(F.xxhash64(block), F.lit(3))
    got = exact_dedup.exact_duplicates(docs, block_bytes=16, **({"digest": few} if clashes else {})).collect()
    same = defaultdict(list)
    for i, text, *_ in rows:
        same[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    expected = {i: (min(ids), len(ids)) for ids in same.values() for i in ids}
    assert {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in got} == expected and len(got) == len(rows)
    assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in got)
    assert exact_dedup.exact_duplicates(empty(spark)).count() == 0


def test_duplicate_documents_equal_sql(spark, data_root):
    base = f"{data_root}/sf0.001"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{base}/documents.parquet'")
    expected = con.execute(exact_dedup.DUPLICATE_DOCUMENTS_SQL).fetchall()
    assert sorted(map(tuple, exact_dedup.duplicate_documents(spark, base).collect())) == sorted(expected)


def linked(rows, size, percent=80):
    """Smallest id that links lead to, by comparing all pairs."""
    sets = {}
    for i, text, *_ in rows:
        words = (text or "").encode().lower().split()
        k = min(size, len(words))
        sets[i] = {tuple(words[j : j + k]) for j in range(len(words) - k + 1)} if words else set()
    parent = {i: i for i in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                parent[y] = x
    return {i: top(i) for i in sets}, {i: len(s) for i, s in sets.items()}


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_comparing_all_pairs(spark, size):
    docs, rows = made_up(spark, seed=size)
    got = near_dedup.near_duplicates(docs, size).collect()
    component, shingles = linked(rows, size)
    assert {r["doc_id"]: r["component_id"] for r in got} == component and len(got) == len(rows)
    assert {r["doc_id"]: r["n_shingles"] for r in got} == shingles
    assert near_dedup.near_duplicates(empty(spark)).count() == 0


def test_near_copies_that_only_meet_in_their_original(spark):
    """Each copy changes other words, so most pairs of copies are not similar enough themselves."""
    draw = random.Random(3)
    words = [f"w{k}" for k in range(200)]
    rows = []
    for i in range(60):
        copy = list(words)
        for k in draw.sample(range(200), 0 if i == 30 else 9):
            copy[k] = f"x{i}-{k}"
        rows.append((i, " ".join(copy), None, None, None, None))
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, DOCS), 2).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == linked(rows, 2)[0]


def test_mix_meets_its_targets(spark):
    docs, rows = made_up(spark, n=400)
    got = mixing.mix_sources(docs, block_words=5, shard_words=800).collect()
    again = mixing.mix_sources(docs, block_words=5, shard_words=800).collect()
    assert sorted(map(str, got)) == sorted(map(str, again)) and len(got) == len(rows)
    assert {r["doc_id"]: r["size"] for r in got} == {r[0]: len((r[1] or "").split()) for r in rows}
    taken, target = Counter(), {}
    for r in got:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert r["target"] <= 3 * r["source_size"] + 1e-6
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in got))
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] + 10 for s in target)
    assert mixing.mix_sources(empty(spark)).count() == 0


def test_apportionment_gives_the_highest_quotients(spark):
    draw = random.Random(1)
    claims = [draw.choice([0.0, 1.0, 3.0, draw.random() * 1000]) for _ in range(40)]
    for seats in (0, 1, 17, 5000):
        heap, won = [(-c, i) for i, c in enumerate(claims) if c], Counter()
        heapq.heapify(heap)
        for _ in range(seats):
            _, i = heapq.heappop(heap)
            won[i] += 1
            heapq.heappush(heap, (-claims[i] / (2 * won[i] + 1), i))
        parties = spark.createDataFrame([(i, c, seats) for i, c in enumerate(claims)], "party int, claim double, seats long")
        got = mixing.apportion(parties, "claim", "seats", [], ["party"]).collect()
        assert {r["party"]: r["quota"] for r in got} == {i: won[i] for i in range(len(claims))}


def test_languages_of_documents_that_were_held_out(spark, data_root):
    base = f"{data_root}/sf0.01"
    got = language_id.document_languages(spark, base).join(
        spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang"), "doc_id").filter("held_out").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in got]) > 0.98 and all(0 <= r["score"] <= 1 for r in got)


def test_language_samples_hold_each_text_once(spark):
    """Half of all rows repeat one invented text; one language has 2,000 rows but two texts."""
    rows = [("aa", f"text number {i}") for i in range(3000)] + [("aa", "hot")] * 5000 + [("bb", f"copy {i % 2}") for i in range(2000)]
    labelled = spark.createDataFrame(rows, "lang string, text string")
    for seed in range(4):
        got = Counter((r["lang"], r["text"]) for r in language_id.sample_texts(labelled, 400, seed).collect())
        assert set(got.values()) == {1} and {("bb", "copy 0"), ("bb", "copy 1")} <= set(got) and 120 < len(got) < 300
    assert language_id.sample_texts(labelled.limit(0), 400, 5).count() == 0


def test_languages_of_odd_texts(spark):
    docs, _ = made_up(spark, n=20)
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_languages(docs).collect()}
    assert found[20] == found[21] == found[22] == "und" and found[23] == "xx"
    assert language_id.identify_languages(empty(spark)).count() == 0


@pytest.fixture(scope="session")
def vocabulary_32k():
    return vocabulary.load_vocabulary(vocabulary.model_path())


def test_pieces_of_chunks_score_as_high_as_those_of_the_whole_text(spark, vocabulary_32k):
    docs, rows = made_up(spark, n=30)
    odd = [(900, "  two  spaces é漢字🙂\n" * 9, *[None] * 4), (901, "x" * 333, *[None] * 4)]
    docs = docs.unionByName(spark.createDataFrame(odd, DOCS))
    score = {i: s for i, s in vocabulary_32k.pieces.values()}
    cost = lambda ids: (sum(score.get(i, 0) for i in ids), sum(i not in score for i in ids))
    whole = {r["doc_id"]: r for r in pieces.encode_pieces(docs, vocabulary_32k).collect()}
    parts = {r["doc_id"]: r for r in pieces.encode_pieces(docs, vocabulary_32k, chunk_chars=40).collect()}
    assert len(whole) == len(parts) == len(rows) + 2
    assert all(r["decodes"] for r in [*whole.values(), *parts.values()])
    assert all(whole[i]["ids"] is None or cost(whole[i]["ids"]) == cost(parts[i]["ids"]) for i in whole)
    assert whole[30]["ids"] is None and whole[31]["ids"] == []
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=vocabulary.model_path())
    assert all(model.decode(parts[i]["ids"]) == text for i, text, *_ in odd)


def test_words_encoded_together_have_the_pieces_of_a_search_of_their_own(vocabulary_32k):
    encoder = pieces.Encoder(vocabulary_32k)
    words = ["▁the", "▁interoperability", "aaaaaaa", "▁▁▁", "▁naïve", "▁日本語", "▁\x00", "x" * 60, "🙂"]
    encoder.learn(set(words))
    for word in words:
        assert np.frombuffer(encoder.words[word], np.int32).tolist() == encoder.path(word, 0, len(word), len(word))


def test_word_pieces_equal_the_greedy_search(spark):
    starts, inner = ["k", "ka", "kan", "lo", "m", "ter", "vues"], ["n", "r", "ra", "a", "st", "i", "dol", "s", "t", "es"]

    def greedy(word):
        at = count = 0
        while at < len(word):
            end = next((e for e in range(len(word), at, -1) if word[at:e] in (inner if at else starts)), None)
            if end is None:
                return 1
            at, count = end, count + 1
        return count

    docs, rows = made_up(spark)
    got = {r["doc_id"]: (r["n_words"], r["n_tokens"]) for r in token_counts.count_tokens(docs, starts, inner).collect()}
    assert got == {i: (len((t or "").split()), sum(map(greedy, (t or "").split()))) for i, t, *_ in rows}


def test_words_that_only_the_space_mark_begins(spark, tmp_path, vocabulary_32k):
    """Digits, Chinese characters and characters outside the vocabulary, against a plain search for the longest piece."""
    def greedy(word):
        at = count = 0
        while at < len(word):
            end = next((e for e in range(len(word), at, -1) if word[at:e] in vocabulary_32k.pieces), None)
            count += 1 if end else len(word[at].encode())
            at = end or at + 1
        return count

    words = ["2024-05-06", "ñción", "日本語の文章はとても長いです。", "🙂", "naïve🙂x", "the", "\x00a", "a▁the", "龘龘"]
    rows = [(i, word, *[None] * 4) for i, word in enumerate([*words, " ".join(words)])]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.document_token_counts(spark, str(tmp_path)).collect()}
    expected = [greedy(vocabulary.SPACE + word) for word in words]
    assert got == dict(enumerate([*expected, sum(expected)])) and expected[:2] == [11, 3]


def test_quality_counts_and_verdict(spark):
    docs, rows = made_up(spark)
    junk = " ".join(f"{a}%$#{k}" for k, a in enumerate(WORDS * 3))
    docs = docs.unionByName(spark.createDataFrame([(900, junk, "xx", None, None, None)], DOCS))
    got = {r["doc_id"]: r for r in quality.quality_rules(docs).collect()}
    assert len(got) == len(rows) + 1 and not got[900]["base_failed"] and not got[900]["kept"]
    for i, text, *_ in rows:
        words = (text or "").split()
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
        assert r["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
    assert quality.quality_rules(empty(spark)).count() == 0


def test_texts_without_the_common_words_of_their_language_fail(spark):
    """Invented languages: a third of all words of "xx" are its common ones, and "zz" has none; random letters claim to be "xx"."""
    draw = random.Random(3)
    rare = lambda: "".join(draw.choices("aeioulnrst", k=draw.randint(4, 9)))
    natural = lambda n: " ".join(draw.choice(WORDS[:30]) if k % 3 == 0 else rare() for k in range(n))
    letters = lambda n: " ".join(rare() for _ in range(n))
    texts = [(i, natural(draw.choice([60, 150, 400])), "xx") for i in range(150)]
    texts += [(200 + i, letters(300), "zz") for i in range(5)]
    texts += [(300, letters(300), "xx"), (301, letters(60), "xx"), (302, letters(300), None)]
    got = {r["doc_id"]: r for r in quality.quality_rules(spark.createDataFrame(texts, "doc_id long, text string, lang string")).collect()}
    assert {i for i, r in got.items() if not r["kept"]} == {300}
    assert got[300]["foreign"] > 0.95 and got[300]["word_distance"] < 0.5
    assert got[301]["foreign"] is None and got[302]["foreign"] is None


def test_snapshots_of_longer_conversations_go(spark):
    """Invented turns: 1 and 2 begin 3; 4 and 5 are equal; 6 differs in a role; 7 repeats a row."""
    turns = [(1, 0, "user", "Hi"), (2, 0, "user", "Hi"), (2, 1, "assistant", "Yes?"), (3, 0, "user", "Hi"),
             (3, 1, "assistant", "Yes?"), (3, 2, "user", None), (4, 0, "user", "Bye"), (5, 0, "user", "Bye"),
             (6, 0, None, "Hi"), (7, 0, "user", "<|im_end|>"), (7, 0, "user", "<|im_end|>")]
    schema = "conv_id long, turn int, role string, text string"
    got = {r["conv_id"]: r for r in chats.format_chats(spark.createDataFrame(turns, schema)).collect()}
    assert {i: (r["n_turns"], r["n_copies"]) for i, r in got.items()} == {3: (3, 1), 4: (1, 2), 6: (1, 1), 7: (1, 1)}
    assert got[3]["text"] == ("<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nYes?<|im_end|>\n"
                              "<|im_start|>user\n<|im_end|>\n")
    assert got[7]["text"] == "<|im_start|>user\n< |im_end|><|im_end|>\n"
    assert chats.format_chats(spark.createDataFrame([], schema)).count() == 0


def test_licences_come_from_the_nearest_folder(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/COPYING.txt", "x\nLicensed under CC BY-NC 4.0."),
             ("a/b/c/f.py", "no notice"), ("a/x.py", None), ("a/y.py", "Licensed under the Apache License, Version 2.0."),
             ("z.py", "my license to drive"), (None, "Released under the MIT License."), ("a/x.py", None)]
    got = {r["path"]: (r["license"], r["licensed_by"]) for r in licenses.scan_licenses(
        spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", "a/LICENSE"), "a/b/COPYING.txt": ("CC-BY-NC-4.0", "a/b/COPYING.txt"),
                   "a/b/c/f.py": ("CC-BY-NC-4.0", "a/b/COPYING.txt"), "a/x.py": ("MIT", "a/LICENSE"),
                   "a/y.py": ("Apache-2.0", "a/y.py"), "z.py": (None, None)}


def test_licences_of_wrapped_notices_and_identifiers(spark):
    bsd = ("Copyright (c) 2020, Someone\nAll rights reserved.\n\nRedistribution and use in source and binary forms, with or without\n"
           "modification, are permitted provided that the following conditions are met:\n\n1. Redistributions of source code must "
           "retain the above copyright notice,\n   this list of conditions and the following disclaimer.\n\n2. Redistributions in "
           "binary form must reproduce the above copyright notice,\n   this list of conditions and the following disclaimer in the "
           "documentation\n   and/or other materials provided with the distribution.\n\n{}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT "
           "HOLDERS AND CONTRIBUTORS \"AS IS\"\nAND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE\nIMPLIED "
           "WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE\nDISCLAIMED. IN NO EVENT SHALL THE HOLDER BE LIABLE")
    third = ("3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote "
             "products derived from\n   this software without specific prior written permission.\n\n")
    gnu = ("# This program is free software; you can redistribute it and/or\n# modify it under the terms of the GNU {} Public\n# License "
           "as published by the Free Software Foundation; either\n# version {} of the License, or (at your option) any later version.\nx = 1")
    files = {
        "BSD-3-Clause": [bsd.format(third), "// SPDX-License-Identifier: BSD-3-Clause"],
        "BSD-2-Clause": [bsd.format("")],
        "MPL-2.0": ["/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was "
                    "not distributed with this\n * file, You can obtain one at http://mozilla.org/MPL/2.0/. */\nint x;"],
        "MIT": ["# SPDX-License-Identifier: MIT\nimport os", "MIT License\n\nCopyright (c) 2020 Someone"],
        "GPL-2.0": ["GNU General Public License, version 2", gnu.format("General", 2), "/* SPDX-License-Identifier: GPL-2.0-or-later */"],
        "GPL-3.0": [gnu.format("General", 3), "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007"],
        "LGPL-2.1": [gnu.format("Lesser General", "2.1")], "AGPL-3.0": [gnu.format("Affero General", 3)],
        "Apache-2.0": ["# Licensed under the Apache License,\n# Version 2.0 (the \"License\"); you may not\n# use this file except in compliance"],
        "Zlib": ["SPDX-License-Identifier: Zlib"],
        None: ["the domain of a function needs no permission"],
    }
    rows = [(f"{name}/{k}", text) for name, texts in files.items() for k, text in enumerate(texts)]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()
    assert {r["path"]: str(r["license"]) for r in got} == {path: path.partition("/")[0] for path, _ in rows}


def test_licences_that_a_file_states_itself_are_never_inherited(spark):
    apache = "                                 Apache License\n                           Version 2.0, January 2004\n" \
             "                        http://www.apache.org/licenses/\n\n   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION\n"
    eclipse = "/* This program and the accompanying materials\n * are made available under the terms of the Eclipse Public\n * License v2.0 */"
    files = {
        "LICENSE": ("Released under the MIT License.", "MIT"), "inherits.py": ("x = 1", "MIT"), "no_text.py": (None, "MIT"),
        "points.go": ("// Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file.", "MIT"),
        "points.js": ("/* Distributed under the license found in the LICENSE file. */", "MIT"),
        "zlib.c": ("/* SPDX-License-Identifier: Zlib */\n/* Parts released under the MIT License. */", "Zlib"),
        "eclipse.java": (eclipse, "other"), "closed.c": ("Proprietary: no license is granted", "other"),
        "choice.rs": ("// SPDX-License-Identifier: MIT OR Apache-2.0", "MIT OR Apache-2.0"),
        "package.toml": ('license = "MIT OR Apache-2.0"', "MIT OR Apache-2.0"), "bare.txt": ("(MIT OR GPL-2.0-or-later)", "MIT OR GPL-2.0"),
        "exception.cpp": ("// SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception", "Apache-2.0 WITH LLVM-exception"),
        "apache/LICENSE": (apache, "Apache-2.0"), "apache/below.py": ("", "Apache-2.0"),
        "eclipse/LICENSE": (eclipse, "other"), "eclipse/below.py": ("", "other"), "long.txt": ("word " * 50_000, "MIT"),
    }
    rows = [(path, text, "x", 1.0) for path, (text, _) in files.items()]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string, license string, score double"))
    assert {r["path"]: r["license"] for r in got.collect()} == {path: name for path, (_, name) in files.items()}
    assert licenses.scan_licenses(spark.createDataFrame([], "path string, text string")).count() == 0


def test_main_text_of_pages(spark):
    plain = ("<html><body><div class='menu'>Home</div><div id='text'><h2>Title {0}</h2><p>Some words {0} &amp; more<p>and\n"
             "<b>bold</b> ones {0}</div><div class='comments'><p>First! {0}</p></div><footer>(c) us</footer></body></html>")
    pages = [(i, f"http://plain.example/{i}", plain.format(f"n{i}")) for i in range(5)]
    marked = ("<nav><ul><li>Up<li>Down</ul></nav><article><header><h1>A</h1></header><p>One<br>two</p><aside>See also</aside>"
              "<form>Mail?</form><script>var t='</p>';</script><p>All rights reserved.</p></article>")
    pages += [(10, "https://News.example/a", marked), (11, None, None), (12, "https://news.example/b", "")]
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in html_text.extract_main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(got[i][0] == f"Title n{i}\n\nSome words n{i} & more\n\nand bold ones n{i}" for i in range(5))
    assert got[10][0] == "A\n\nOne two\n\nAll rights reserved." and got[11] == got[12] == ("", 0)
    assert all(n == len(text) for text, n in got.values())


def test_main_text_of_every_template_of_a_host(spark):
    """Most pages have an article element; two of another template don't, and one of those has a table and a subheading."""
    page = "<html><body><div class='top'>Our site</div>{}<div class='low'>Call us</div></body></html>"
    pages = [(i, page.format(f"<article><h1>News {i}</h1><p>Words of page {i}</p></article>")) for i in range(60)]
    pages += [(60, page.format("<div id='text'><h2>Old title</h2><p>An older page with words of its own</p></div>")),
              (61, page.format("<div id='text'><h2>Older title</h2><p>Another page with a few words</p><h3>Prices</h3>"
                               "<table><tr><td>Tea<td>two</table></div>"))]
    got = {r["page_id"]: r["text"] for r in html_text.extract_main_text(spark.createDataFrame(
        [(i, f"http://mixed.example/{i}", html) for i, html in pages], "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"News {i}\n\nWords of page {i}" for i in range(60))
    assert got[60] == "Old title\n\nAn older page with words of its own"
    assert got[61].startswith("Older title\n\nAnother page with a few words\n\nPrices\n\nTea") and got[61].endswith("two")


def test_main_text_of_rare_structures_without_an_article_element(spark):
    page = "<body><div class='top'>Our site</div><div id='text'><h1>Title {0}</h1><p>Plain words that only page {0} has</p>{1}</div></body>"
    rare = "<h3>Seen once</h3><blockquote><p>A quote</p></blockquote><ul><li>An item</ul>"
    pages = [(i, f"http://plain.example/{i}", page.format(i, rare if i == 70 else "")) for i in range(90)]
    pages.append((99, "http://single.example/", page.format(99, "")))
    got = {r["page_id"]: r["text"] for r in html_text.extract_main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    more = {70: "\n\nSeen once\n\nA quote\n\nAn item"}
    assert got == {i: f"Title {i}\n\nPlain words that only page {i} has{more.get(i, '')}" for i, *_ in pages}


def test_pipeline_stages_keep_the_columns(spark):
    import corpus_pipeline

    docs, _ = made_up(spark, n=60)
    for frame in (docs, empty(spark)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            columns = frame.columns
            frame = stage(spark, frame, "").cache()
            assert frame.columns == columns
        assert corpus_pipeline.STAGES[-1][1](spark, frame, "").filter("NOT decodes").isEmpty()


def test_long_texts_without_spaces_are_not_remembered():
    """Each made-up text is one word of a thousand characters, as in Chinese."""
    texts = [chr(0x4E00 + i) * 1000 for i in range(20_000)]
    numbers, counter = shingles.WordNumbers(), token_counts.PieceCounter(["ka"], ["n"], byte_pieces=True)
    encoder = pieces.Encoder(vocabulary.load_vocabulary(vocabulary.model_path()))
    assert all(len(shingles.shingle_set(text, 5, numbers)) == 1 for text in texts)
    assert len({counter[text] for text in texts[:2000]}) == 1
    for start in range(0, 1000, 100):
        encoder.texts([pieces.marked(text) for text in texts[start : start + 100]])
    assert not numbers and not counter and len(encoder.words) <= 100


def test_names_that_only_describe_the_page_lose_no_text(spark):
    """Made-up pages with the class names that common publishing systems write."""
    body = ("<body class='single-post no-sidebar comments-open'><div id='menu'>Home</div><article class='post has-comments'>"
            "<header class='entry-header'><h1>Title {0}</h1></header><div class='entry'><p>Words {0} in​side</p></div></article>"
            "<div class='site-footer'>Imprint</div></body>")
    plain = "<body class='with-sidebar'><div class='no-sidebar'><p>Only words {0}</p><p>and more {0}</p></div><div class='sidebar'>Ads</div></body>"
    pages = [(i, f"http://{host}.example/{i}", html.format(i)) for host, html in (("a", body), ("b", plain)) for i in range(3)]
    got = {(r["url"], r["text"]) for r in html_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {(f"http://a.example/{i}", f"Title {i}\n\nWords {i} in​side") for i in range(3)} | {
        (f"http://b.example/{i}", f"Only words {i}\n\nand more {i}") for i in range(3)}


def test_deeply_nested_pages_take_little_time():
    started = time.perf_counter()
    assert [text for _, text in wrappers.text_blocks("<div>" * 8000 + "deep" + "</div>" * 8000)] == ["deep"]
    assert time.perf_counter() - started < 1


def test_pipeline_predicts_each_language_once(spark):
    import corpus_pipeline

    # The texts are made up for the test.
    docs = spark.createDataFrame([(1, "the cat sat", "en", "a"), (2, "le chat dort", "fr", "a")], "doc_id long, text string, lang string, source string")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        plan = corpus_pipeline.with_known_language(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert plan.count("ArrowEvalPython") == 1
