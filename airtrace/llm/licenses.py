"""Licences of files, from their own notices or the nearest licence file above them.

Around each word that may speak of a licence, stretches of text as long as the
template notices are compared with them by the cosine of their TF-IDF vectors,
as joins on words. Line breaks and comment marks don't count, so wrapped notices
match too. A file that names its licence by identifiers keeps them as written, so
``MIT OR Apache-2.0`` stays a choice. A file that states nothing inherits from the
licence file in the nearest directory above it; one that states a licence unknown
here doesn't.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from airtrace.llm.common import written

#: Parts of usual notices.
PERMISSION = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
              "associated documentation files, to deal in the Software without restriction")
REDISTRIBUTION = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution. ")
ENDORSEMENT = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
               "products derived from this software without specific prior written permission. ")
DISCLAIMER = ("This software is provided by the copyright holders and contributors \"as is\" and any express or implied "
              "warranties, including, but not limited to, the implied warranties of merchantability and fitness for a "
              "particular purpose are disclaimed.")
GNU = [("GPL", "General", ("1.0", "2.0", "3.0")), ("LGPL", "Lesser General", ("2.1", "3.0")),
       ("LGPL", "Library General", ("2.0",)), ("AGPL", "Affero General", ("3.0",))]
#: Usual notices of widespread licences: how files name them, and how their texts begin.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", PERMISSION),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    *((f"Apache-{v}", f"{text} {v}.") for v in ("1.1", "2.0") for text in (
        "Licensed under the Apache License, Version", "Apache Software License, Version")),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License."),
    *((f"{name}-{v}", text.format(kind=kind, v=v)) for name, kind, versions in GNU for v in versions for text in (
        "This work is licensed under the GNU {kind} Public License, version {v}.",
        "Licensed under the GNU {kind} Public License, version {v}.",
        "GNU {kind} Public License, version {v}",
        "you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published by the "
        "Free Software Foundation, either version {v} of the License",
        "you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published by the "
        "Free Software Foundation; version {v} of the License")),
    ("BSD-2-Clause", "Released under the 2-clause BSD License."),
    ("BSD-2-Clause", REDISTRIBUTION + DISCLAIMER),
    ("BSD-3-Clause", "Released under the 3-clause BSD License."),
    ("BSD-3-Clause", REDISTRIBUTION + ENDORSEMENT + DISCLAIMER),
    *((f"MPL-{v}", f"{text} Mozilla Public License, v. {v}.") for v in ("1.1", "2.0") for text in (
        "This Source Code Form is subject to the terms of the", "The contents of this file are subject to the", "")),
    *((f"CC-{kind}-{v}", f"Licensed under CC {kind} {v}.") for v in ("2.0", "2.5", "3.0", "4.0") for kind in (
        "BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    # How the full texts begin.
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    *((f"MPL-{v}", f"Mozilla Public License Version {v}") for v in ("1.1", "2.0")),
    ("CC0-1.0", "CC0 1.0 Universal"),
]
TEMPLATES += [(name, f"SPDX-License-Identifier: {name}") for name in dict.fromkeys(name for name, _ in TEMPLATES)]
CUE = r"^(licen[cs]e[ds]?|permission|redistribut\w*|domain|spdx|cc)$"
SPEAKS_OF_LICENCES = r"(?i)licen[cs]e|permission|redistribut|domain|SPDX|CC0"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying)([.-].*)?$"
#: The licence of files that state one which no template matches.
UNKNOWN = "other"
#: An identifier such as GPL-2.0+, and others joined to it.
IDENTIFIER = r"[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?\+?"
JOINED = rf"\)?[ \t]+(?:AND|OR|WITH)[ \t]+\(?{IDENTIFIER}"
#: Words that state some licence, as ``_words`` joined by spaces. Pointers to a licence file state none.
STATEMENT = (
    r"\b(?:licensed|released|distributed|available|published|provided) under (?:the )?+(?:terms (?:and conditions )?of )?+"
    r"(?:the |an? )?+(?!license|same|this)(?:\S+ ){1,6}?license\b(?! file| in | (?:\S+ ){0,3}found)"
    r"|\bpermission is (?:hereby )?granted\b|\bno (?:\S+ )?license is (?:hereby )?granted\b|\bproprietary and confidential\b"
    r"|\b(?:public|software) license (?:version |v )?\d")


def _words(text: Column) -> Column:
    """Runs of letters, and numbers. "GPLv2", "GPL-2.0" and "GPL 2" have the same words."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), r"(\d)\.0(?![.\d])", "$1"), r"(?<![a-z])v(?=[. ]{0,2}\d)|(?<=gpl)v(?=\d)", " ")
    return F.regexp_extract_all(F.regexp_replace(plain, "licence", "license"), F.lit(r"\p{L}+|\p{N}+(?:\.\p{N}+)*"), F.lit(0))


def _cues(words: Column) -> Column:
    """Places, from 0, of the words that may speak of a licence."""
    return F.filter(F.transform(words, lambda word, k: F.when(word.rlike(CUE), k)), lambda k: k.isNotNull())


def notices(files: DataFrame, least: float = 0.7) -> DataFrame:
    """path, license, score of each file with a line or stretch of text that matches a template.

    A template's version must stand in the text, whatever the score.
    """
    spark = files.sparkSession
    templates = spark.createDataFrame([(i, *t) for i, t in enumerate(TEMPLATES)], "template int, license string, notice string")
    templates = written(templates.withColumn("words", _words(F.col("notice"))).select(
        "template", "license", "words", F.struct(F.get(_cues(F.col("words")), F.lit(0)).alias("before"), F.size("words").alias("size")).alias("shape")),
        "license-notices-known")
    number = F.col("word").rlike(r"^\p{N}").cast("int")
    template_words = templates.select("template", "license", "shape", F.explode("words").alias("word")).groupBy(
        "template", "license", "shape", "word").agg(F.count(F.lit(1)).alias("uses"))
    weigh = lambda uses, idf: uses * idf
    rarest = F.log(F.lit(1.0 + len(TEMPLATES)))
    idf = template_words.groupBy("word").agg(F.log(1 + len(TEMPLATES) / F.count(F.lit(1))).alias("idf"))
    weighted = template_words.join(idf, "word").withColumn("weight", weigh(F.col("uses"), F.col("idf")))
    whole = W.partitionBy("template")
    weighted = written(weighted.withColumn("share", F.col("weight") / F.sqrt(F.sum(F.col("weight") ** 2).over(whole))).withColumn(
        "numbers", F.sum(number).over(whole)), "license-templates")

    # A stretch reaches as far around its cue as a template around its first one; a line is compared with every template.
    shapes = templates.agg(F.collect_set("shape").alias("shapes"))
    texts = files.filter(F.col("text").rlike(SPEAKS_OF_LICENCES)).select("path", "text")
    lines = texts.select("path", F.explode(F.split("text", "\n")).alias("line")).select(
        "path", _words(F.col("line")).alias("words"), F.lit(None).cast(templates.schema["shape"].dataType).alias("shape")).filter(F.size(_cues(F.col("words"))) > 0)
    places = texts.select("path", _words(F.col("text")).alias("words")).select("path", "words", F.explode(_cues(F.col("words"))).alias("cue"))
    start = F.greatest(F.col("cue") - F.col("shape.before"), F.lit(0))
    stretches = places.crossJoin(F.broadcast(shapes)).select("path", "words", "cue", F.explode("shapes").alias("shape")).select(
        "path", F.slice("words", start + 1, F.col("cue") - F.col("shape.before") + F.col("shape.size") - start).alias("words"), "shape")
    compared = lines.unionByName(stretches).withColumn("stretch", F.xxhash64("words", "shape")).dropDuplicates(["path", "stretch"])
    words = compared.select("path", "stretch", "shape", F.explode("words").alias("word")).groupBy(
        "path", "stretch", "shape", "word").agg(F.count(F.lit(1)).alias("uses"))
    known = weighted.groupBy("word").agg(F.first("idf").alias("idf"), F.collect_list(
        F.struct("template", "license", "share", "shape", "numbers")).alias("templates"))
    vectors = words.join(F.broadcast(known), "word", "left").withColumn("weight", weigh(F.col("uses"), F.coalesce("idf", rarest)))
    lengths = vectors.groupBy("path", "stretch").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    alike = F.filter("templates", lambda t: F.col("shape").isNull() | (t["shape"] == F.col("shape")))
    products = vectors.select("path", "stretch", "word", "weight", F.explode(alike).alias("t")).groupBy(
        "path", "stretch", "t.template", "t.license", "t.numbers").agg(
        F.sum(F.col("weight") * F.col("t.share")).alias("dot"), F.sum(number).alias("found"))
    scored = products.filter("found = numbers").join(lengths, ["path", "stretch"]).select(
        "path", "license", F.round(F.col("dot") / F.col("norm"), 9).alias("score"))
    return scored.filter(F.col("score") >= least).groupBy("path").agg(
        F.max(F.struct("score", "license")).alias("best")).select("path", "best.license", "best.score")


def _declared(text: Column) -> Column:
    """The identifiers after an SPDX tag, or else known ones that AND, OR or WITH join; null without."""
    names = "|".join(re.escape(name) for name in dict.fromkeys(name for name, _ in TEMPLATES))
    tag = F.regexp_extract(text, rf"SPDX-License-Identifier:[ \t]*(\(?{IDENTIFIER}(?:{JOINED})*\)?)", 1)
    choice = F.regexp_extract(text, rf"(?<![\w.-])((?:{names})(?:-or-later|-only|\+)?(?:{JOINED})+\)?)", 1)
    found = F.coalesce(F.nullif(tag, F.lit("")), F.nullif(choice, F.lit("")))
    return F.regexp_replace(F.regexp_replace(found, r"-(?:or-later|only)\b|\+", ""), r"^\(([^()]*)\)$|^([^()]*)\)$", "$1$2")


def stated_licenses(files: DataFrame, least: float = 0.7) -> DataFrame:
    """path, license, score of each file that states a licence.

    Identifiers count before notices. ``license`` is ``UNKNOWN`` where a file
    states one that neither gives; ``score`` is null unless a notice gives it.
    """
    matched = notices(files, least).withColumnRenamed("license", "matched")
    says = F.when(F.col("text").rlike(SPEAKS_OF_LICENCES), F.array_join(_words(F.col("text")), " ").rlike(STATEMENT))
    named = files.select("path", _declared(F.col("text")).alias("declared"), F.when(says, F.lit(UNKNOWN)).alias("other")).filter(
        "declared IS NOT NULL OR other IS NOT NULL").groupBy("path").agg(F.min("declared").alias("declared"), F.min("other").alias("other"))
    same = F.coalesce(F.lower("declared") == F.lower("matched"), F.col("declared").isNull())
    return matched.join(named, "path", "full").select(
        "path", F.coalesce(F.when(same, F.col("matched")), "declared", "other").alias("license"), F.when(same, F.col("score")).alias("score"))


def _folder(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def scan_licenses(files: DataFrame, least: float = 0.7) -> DataFrame:
    """One row per path: path, license, score, licensed_by (the file that states it).

    ``files`` has path and text. The best-scoring notice of a file counts, ties
    by the licence's name. ``license`` is "other" where a licence is stated that
    no template matches. A licence named by identifiers has no score. All three
    are null where neither the file nor a licence file above it states one. Null
    texts state none; rows that repeat a path count once; rows without a path
    are left out.
    """
    own = written(stated_licenses(files.select("path", "text").filter("path IS NOT NULL"), least), "license-notices")
    paths = files.select("path").filter("path IS NOT NULL").distinct()
    stated = own.filter(F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE)).groupBy(
        _folder(F.col("path")).alias("folder")).agg(F.min_by(F.struct(F.col("path").alias("licensed_by"), "license", "score"), "path").alias("from"))
    stated = written(stated, "licensed-folders")
    # Files of one folder share their ancestors, so folders are looked up, not files.
    folders = paths.select(_folder(F.col("path")).alias("home")).distinct()
    parts = F.split("home", "/")
    above = folders.select("home", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("folder"))
    nearest = written(above.join(stated, "folder").groupBy("home").agg(
        F.max_by("from", F.length("folder")).alias("from")), "inherited-licenses")
    found = paths.join(own, "path", "left").withColumn("home", _folder(F.col("path"))).join(nearest, "home", "left")
    stated_here = F.col("license").isNotNull()
    return found.select(
        "path", F.coalesce("license", "from.license").alias("license"), F.coalesce("score", "from.score").alias("score"),
        F.when(stated_here, F.col("path")).otherwise(F.col("from.licensed_by")).alias("licensed_by"))
