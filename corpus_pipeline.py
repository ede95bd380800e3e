"""From raw documents to token ids: the stages of a training corpus.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written
and read again as the next one's ``docs``. All but the last return the columns
of ``docs``, whatever they are besides doc_id, text, lang and source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrace.llm.common import table, written
from airtrace.llm.exact_dedup import exact_duplicates
from airtrace.llm.language_id import UNKNOWN, fit_language_model, predictor
from airtrace.llm.mixing import mix_sources
from airtrace.llm.near_dedup import near_duplicates
from airtrace.llm.pieces import encode_documents


#: Documents that Spark hands to Python at a time. Its default of 10,000 takes much memory for whole texts.
BATCH_ROWS = 500


def _use_small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def with_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in some language; without text or letters they go. A missing ``lang`` is filled in."""
    _use_small_batches(spark)
    # Not deterministic for Spark, or else it would predict once for the filter and once more for the column.
    predict = predictor(fit_language_model(docs)).asNondeterministic()
    found = docs.withColumn("_language", predict(F.col("text"))).filter(
        (F.col("_language.lang") != UNKNOWN) | F.col("text").rlike(r"\p{L}"))
    lang = F.coalesce("lang", F.nullif("_language.lang", F.lit(UNKNOWN)))
    return found.withColumn("lang", lang).select(*_columns(docs))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each text. Rows that repeat id and text count once."""
    return _kept(docs, exact_duplicates(docs)).dropDuplicates(["doc_id", "text"])


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    _use_small_batches(spark)
    return _kept(docs, near_duplicates(docs))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, up to three times, to the nearest whole document.

    Those of which it takes less than half go, and so do those without words.
    """
    taken = mix_sources(docs).filter("size > 0").groupBy(F.col("doc_id").alias("_id")).agg(
        F.max(F.floor(F.col("taken") / F.col("size") + 0.5)).cast("int").alias("_copies")).filter("_copies > 0")
    return docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_id"))).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*_columns(docs))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of each document, and whether they decode to its text."""
    _use_small_batches(spark)
    return encode_documents(docs)


STAGES = [
    ("language identification", with_known_language),
    ("exact deduplication", without_copies),
    ("near deduplication", without_near_copies),
    ("source mix", mixed),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


def _columns(docs: DataFrame) -> list[Column]:
    return [F.col(f"`{name}`") for name in docs.columns]


def _kept(docs: DataFrame, found: DataFrame) -> DataFrame:
    kept = found.filter("kept").select(F.col("doc_id").alias("_kept_id"))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept_id")), "left_semi")
