"""Language identification from character n-grams.

A multinomial logistic regression over TF-IDF weights of character n-grams. It
is trained with follow-the-regularised-leader and an elastic-net penalty, which
leaves most weights at zero; a temperature fitted on documents kept out of the
training turns its scores into probabilities.

Document frequencies come from every labelled document. The regression is
fitted on a bounded sample of them (``sample_docs``), equal shares for all
languages; prediction reads every document whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrace.llm.common import table
from airtrace.llm.ngrams import BUCKETS, NgramCounter, has_letter

UNKNOWN = "und"


@dataclass
class LanguageModel:
    """``weights`` has a row for each language and a last column for the bias."""

    languages: list[str]
    weights: np.ndarray
    idf: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str | None, count: NgramCounter) -> tuple[str, float]:
        """The likeliest language and its probability."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        used, values = tf_idf(*sparse(count(text)), self.idf)
        chances = softmax((self.weights[:, used] @ values + self.weights[:, -1]) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def sparse(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    used = np.flatnonzero(counts)
    return used, counts[used]


def tf_idf(used: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = (1 + np.log(counts)) * idf[used]
    return used, values / (np.sqrt(values @ values) or 1.0)


class WeighedTexts(Sequence):
    """Buckets and TF-IDF weights of counted texts (used, counts), as (buckets, weights).

    The counts stay in a few flat arrays. A text's weights are computed each time
    they are asked for, so those of one text take memory at once.
    """

    def __init__(self, counted: pa.Table, order: np.ndarray, idf: np.ndarray) -> None:
        used, counts = (counted[name].combine_chunks() for name in ("used", "counts"))
        self.used, self.counts = used.values.to_numpy(), counts.values.to_numpy()
        self.starts, self.order, self.idf = used.offsets.to_numpy(), order, idf

    def __len__(self) -> int:
        return len(self.order)

    def __getitem__(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(*self.starts[self.order[k] : self.order[k] + 2])
        return tf_idf(self.used[own].astype(int), self.counts[own], self.idf)


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=0))
    return powers / powers.sum(axis=0)


def train(
    samples: Sequence[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, epochs: int = 2,
    alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1,
) -> np.ndarray:
    """Weights by follow-the-regularised-leader, one sample (buckets, values) at a time."""
    lead, squares = np.zeros((classes, BUCKETS + 1)), np.zeros((classes, BUCKETS + 1))

    def weights(lead: np.ndarray, squares: np.ndarray) -> np.ndarray:
        shrunk = np.sign(lead) * np.maximum(np.abs(lead) - l1, 0)
        return -shrunk / ((beta + np.sqrt(squares)) / alpha + l2)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for k in order.permutation(len(samples)):
            used, values = np.append(samples[k][0], BUCKETS), np.append(samples[k][1], 1.0)
            z, n = lead[:, used], squares[:, used]
            now = weights(z, n)
            error = softmax(now @ values)
            error[labels[k]] -= 1
            slope = np.outer(error, values)
            grown = n + slope * slope
            lead[:, used] = z + slope - (np.sqrt(grown) - np.sqrt(n)) / alpha * now
            squares[:, used] = grown
    return weights(lead, squares)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the true languages are likeliest.

    One more document counts as spread over all languages, or else a sample
    without errors would make every prediction certain.
    """
    if not len(labels):
        return 1.0
    doubt = 1 / (len(labels) + 1)

    def loss(temperature: float) -> float:
        logs = np.log(np.maximum(softmax(scores.T / temperature), 1e-30))
        return -(1 - doubt) * logs[labels, np.arange(len(labels))].mean() - doubt * logs.mean()

    return float(min(np.geomspace(0.02, 10, 120), key=loss))


def sample_texts(labelled: DataFrame, sample_docs: int, seed: int) -> DataFrame:
    """lang, text, text_key of about ``sample_docs`` different texts, as many of each language if it has them.

    However often a text is repeated, it is drawn as one and once.
    """
    key = F.xxhash64(F.lit(seed), "text")
    different = {r["lang"]: r["texts"] for r in labelled.groupBy("lang").agg(F.approx_count_distinct(key).alias("texts")).collect()}
    if not different:
        return labelled.withColumn("text_key", key)
    share = sample_docs / len(different)
    rate = F.create_map(*[F.lit(x) for lang, n in sorted(different.items()) for x in (lang, min(1.0, share / n))])
    draw = F.pmod(key, F.lit(1 << 20)) / (1 << 20)
    return labelled.filter(draw < F.element_at(rate, F.col("lang"))).select("lang", "text").distinct().withColumn("text_key", key)


def fit_language_model(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_docs: int = 4000, seed: int = 5,
) -> LanguageModel:
    """A model of the languages named in ``docs``; rows without text or label are left out.

    About ``sample_docs`` different texts fit the regression and a quarter as many the temperature.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    found = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().orderBy("lang").collect()}
    languages = list(found)
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS + 1)), np.zeros(BUCKETS))
    frequencies = labelled.select("text").mapInPandas(_document_frequencies, "bucket int, docs long").groupBy(
        "bucket").agg(F.sum("docs").alias("docs")).toPandas()
    with_bucket = np.zeros(BUCKETS)
    with_bucket[frequencies["bucket"]] = frequencies["docs"]
    idf = np.log((1 + sum(found.values())) / (1 + with_bucket)) + 1

    sample = sample_texts(labelled, round(1.25 * sample_docs), seed).mapInPandas(
        _counted, "lang string, text_key long, used array<smallint>, counts array<int>").toArrow()
    keys = sample.select(["lang", "text_key"]).to_pandas().sort_values(["lang", "text_key"], kind="stable")
    labels, order = keys["lang"].map(languages.index).to_numpy(int), keys.index.to_numpy()
    checks = np.arange(len(order)) % 5 == 4
    weights = train(WeighedTexts(sample, order[~checks], idf), labels[~checks], len(languages))
    scores = np.array([weights[:, u] @ v + weights[:, -1] for u, v in WeighedTexts(sample, order[checks], idf)])
    return LanguageModel(languages, weights.astype(np.float32), idf, fit_temperature(scores, labels[checks]))


def _document_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each bucket and task."""
    total, count = np.zeros(BUCKETS, np.int64), NgramCounter()
    for batch in batches:
        for text in batch["text"]:
            total += count(text) > 0
    used = np.flatnonzero(total)
    yield pd.DataFrame({"bucket": used, "docs": total[used]})


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    count = NgramCounter()
    for batch in batches:
        pairs = [sparse(count(text)) for text in batch["text"]]
        yield pd.DataFrame({"lang": batch["lang"], "text_key": batch["text_key"], "used": [p[0] for p in pairs], "counts": [p[1] for p in pairs]})


def predictor(model: LanguageModel) -> Callable[[Column], Column]:
    """A column function from a text to a struct of ``lang`` and ``score``.

    A null text or one without letters gives ``und`` and 0.
    """

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        count = NgramCounter()
        for texts in batches:
            yield pd.DataFrame([model.predict(text, count) for text in texts], columns=["lang", "score"])

    return predict


def in_held_out_fold(id_col: str) -> Column:
    """Whether a document is kept out of the learning, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per row of ``docs``: id, held_out, lang_pred, score.

    Learns from the documents that are not held out and have a text and a
    language. With none of these, every prediction is ``und``.
    """
    model = fit_language_model(docs.filter(~in_held_out_fold(id_col)), text_col, lang_col)
    predict = predictor(model)
    return docs.select(
        F.col(id_col), in_held_out_fold(id_col).alias("held_out"), predict(F.col(text_col)).alias("found")
    ).select(id_col, "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of each document."""
    return identify_languages(table(spark, base, "documents"))
