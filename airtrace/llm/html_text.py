"""Main text of web pages, by a wrapper for each host.

Pages of one host share templates. Aligning the tag streams of pages of every
structure turns what differs into optional groups, repeated groups and text
slots: a regular expression without unions that fits them all. The slots show
which element holds the article in each structure, and all of its text counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from airtrace.llm.common import table, written
from airtrace.llm.wrappers import content_element, infer_wrapper, text_blocks

#: Pages that a host's wrapper is inferred from at least, and those of each structure.
WRAPPER_PAGES = 24
STRUCTURE_PAGES = 2


def host_wrappers(pages: DataFrame, blocks: DataFrame, wrapper_pages: int = WRAPPER_PAGES) -> DataFrame:
    """host, structure and element (the path of what holds the article), from pages of every structure."""
    order = [F.xxhash64("url", "page_id"), "page_id"]
    chosen = blocks.filter(F.size("blocks") > 0).select("host", "structure", "page_id", "url")
    each = chosen.withColumn("place", F.row_number().over(W.partitionBy("host", "structure").orderBy(*order))).filter(
        F.col("place") <= STRUCTURE_PAGES)
    most = chosen.withColumn("place", F.row_number().over(W.partitionBy("host").orderBy(*order))).filter(
        F.col("place") <= wrapper_pages)
    chosen = written(each.unionByName(most).select("page_id", "url", "structure").distinct(), "wrapper-pages")

    def infer(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["page_id", "url", "structure"])
        wrapper = infer_wrapper(group["html"].tolist())
        kinds = group.drop_duplicates("structure")
        found = [content_element(wrapper, {path for path, _ in text_blocks(html)}) for html in kinds["html"]]
        return pd.DataFrame({"host": key[0], "structure": kinds["structure"], "element": found})

    return pages.filter("html IS NOT NULL").select("page_id", "url", "host", "html").join(chosen, ["page_id", "url"]).groupBy(
        "host").applyInPandas(infer, "host string, structure long, element string")


def extract_main_text(pages: DataFrame, wrapper_pages: int = WRAPPER_PAGES) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html): page_id, url, text, n_chars.

    Blocks are joined by an empty line; white space within one is one space. A
    null or empty page has an empty text. Pages without a host share a wrapper.
    """
    hosts = pages.select("page_id", "url", "html", F.coalesce(
        F.lower(F.regexp_extract("url", r"^[^:/]+://([^/?#]*)", 1)), F.lit("")).alias("host"))

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [text_blocks(html or "") for html in b["html"]]
            yield b[["page_id", "url", "host"]].assign(blocks=[[{"path": p, "text": t} for p, t in page] for page in found])

    blocks = hosts.mapInPandas(parse, "page_id long, url string, host string, blocks array<struct<path string, text string>>")
    blocks = written(blocks.withColumn("structure", F.xxhash64(F.array_sort(F.array_distinct("blocks.path")))), "page-blocks")
    wrappers = written(host_wrappers(hosts, blocks, wrapper_pages).distinct(), "wrappers")
    inside = F.filter("blocks", lambda b: (F.col("element") == "") | F.startswith(
        F.concat(b["path"], F.lit("/")), F.concat("element", F.lit("/"))))
    return blocks.join(wrappers, ["host", "structure"], "left").select(
        "page_id", "url", F.coalesce(F.array_join(F.transform(inside, lambda b: b["text"]), "\n\n"), F.lit("")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of each web page."""
    return extract_main_text(table(spark, base, "pages"))
