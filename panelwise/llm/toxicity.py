"""Toxicity scores: a linear classifier on character n-grams scaled by naive Bayes ratios.

A text is the set of its character n-grams of several lengths, hashed into a
fixed number of features.  Each feature is scaled by the log ratio of its
smoothed frequencies in the two classes, and a logistic regression learns how
far to trust it.  Features whose ratio could be chance are left out, which keeps
very long texts from adding up noise.

The model is fitted on a bounded sample of labelled rows, taken in the order of a
hash of their ids.  Spark counts the features of the sample by class, and only those
with enough evidence are brought together for the fit, however long the texts are.
The model is a small array that travels with the scoring function.
Scoring reads every text whole, needs no shuffle and takes texts in chunks.

Defined results: NULL and empty texts get the score of a text without evidence;
repeated rows score alike; labels that are NULL are not learned from; of texts that
repeat an id the least is learned from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from panelwise.sources.storage import pin

SIZES = (4, 5, 6)
FEATURE_BITS = 20
#: Labelled texts used to fit the model, at most.
SAMPLE_ROWS = 8_000
#: Standard errors by which a feature's log ratio must differ from 0.
LEAST_EVIDENCE = 4.0
RIDGE = 0.01
CHUNK_CHARS = 4_000_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Model:
    """Weight of each feature, most of them 0, and the score of a text without any."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def table(self) -> np.ndarray:
        out = np.zeros(1 << FEATURE_BITS)
        out[self.features] = self.weights
        return out


def _grams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length: the features of all ``texts`` in a row, and the text of each."""
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), np.fromiter(map(len, texts), np.int64, len(texts)))
    window = codes = points.astype(np.uint64) + np.uint64(1)
    for width in range(2, max(SIZES) + 1):
        if width > len(points):
            return
        window = window[:-1] * _FACTOR + codes[width - 1:]
        if width in SIZES:
            inside = owner[:len(window)] == owner[width - 1:]
            mixed = (window ^ (window >> np.uint64(29))) * _FACTOR
            yield (mixed >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)[inside], owner[:len(window)][inside]


def _chunks(texts: pd.Series) -> Iterator[list[str]]:
    chunk: list[str] = []
    size = 0
    for text in texts:
        text = (text or "").lower()
        if chunk and size + len(text) > CHUNK_CHARS:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield chunk


@F.pandas_udf(ArrayType(IntegerType(), False))
def _features(texts: pd.Series) -> pd.Series:
    rows = []
    for text in texts:
        parts = [found for found, _ in _grams([(text or "").lower()])]
        rows.append(np.unique(np.concatenate(parts)).astype(np.int32) if parts else np.empty(0, np.int32))
    return pd.Series(rows)


def fit(known: list[np.ndarray], toxic: np.ndarray, used: np.ndarray, scale: np.ndarray) -> Model:
    """The classifier for texts given as places in ``used``, the features with log ratios ``scale``."""
    if toxic.all() or not toxic.any():
        return Model(np.empty(0, np.int64), np.empty(0), 8.0 if len(toxic) and toxic.all() else -8.0)
    at, row = np.concatenate(known), np.repeat(np.arange(len(known)), [len(x) for x in known])

    weights, bias = np.zeros(len(used)), float(np.log(toxic.mean() / (1 - toxic.mean())))
    y, n = toxic.astype(float), len(toxic)
    first, second = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, 301):  # Adam on the full sample
        z = np.bincount(row, weights=(weights * scale)[at], minlength=n) + bias
        error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - y
        slope = np.r_[np.bincount(at, weights=error[row], minlength=len(used)) * scale / n
                      + RIDGE * weights / max(1, len(used)), error.mean()]
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.05 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return Model(used, weights * scale, bias)


def _telling(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The features of ``sample(toxic, features)`` whose log ratio is no chance, ascending, and their ratios."""
    texts = {toxic: count for toxic, count in sample.groupBy("toxic").count().collect()}
    bad, good = (F.count(F.when(is_one, 1)) + 1 for is_one in (F.col("toxic"), ~F.col("toxic")))
    found = (sample.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
             .agg((F.log(bad / (texts.get(True, 0) + 2)) - F.log(good / (texts.get(False, 0) + 2))).alias("ratio"),
                  F.sqrt(1 / bad + 1 / good).alias("error"))
             .where(F.abs("ratio") > LEAST_EVIDENCE * F.col("error"))
             .select("feature", "ratio").orderBy("feature").toPandas())
    return found["feature"].to_numpy(np.int64), found["ratio"].to_numpy(float)


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit a model on at most ``sample_rows`` of the labelled ``docs``."""
    chosen = (labels.where(F.col(label_column).isNotNull()).groupBy(F.col(id_column).alias("id"))
              .agg((F.max(label_column) == 1).alias("toxic")).orderBy(F.xxhash64("id"), "id").limit(sample_rows))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sample = pin(texts.join(F.broadcast(chosen), "id").groupBy("id", "toxic").agg(F.min("text").alias("text"))
                 .select("toxic", _features("text").alias("features")))
    used, ratio = _telling(sample)

    def places(found: pd.Series) -> pd.Series:
        return pd.Series([np.flatnonzero(np.isin(used, x)).astype(np.int32) for x in found])

    places.__annotations__ = {"found": pd.Series, "return": pd.Series}
    known = F.pandas_udf(places, ArrayType(IntegerType(), False))
    rows = sample.select("toxic", known("features").alias("known")).toArrow()
    lists = [np.asarray(x, np.int64) for x in rows.column("known").to_pylist()]
    return fit(lists, np.array(rows.column("toxic").to_pylist(), bool), used, ratio)


def score_texts(texts: pd.Series, table: np.ndarray, bias: float) -> pd.Series:
    """The probability that each text is toxic."""
    scores: list[np.ndarray] = []
    for chunk in _chunks(texts):
        hits = []
        for found, owner in _grams(chunk):
            known = table[found] != 0
            hits.append(owner[known] << FEATURE_BITS | found[known])
        once = np.unique(np.concatenate(hits)) if hits else np.empty(0, np.int64)
        z = np.bincount(once >> FEATURE_BITS, weights=table[once & ((1 << FEATURE_BITS) - 1)],
                        minlength=len(chunk)) + bias
        scores.append(1 / (1 + np.exp(-np.clip(z, -30, 30))))
    return pd.Series(np.concatenate(scores) if scores else np.empty(0))


def toxicity_scores(docs: DataFrame, model: Model, threshold: float = 0.3, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``(id, score, predicted)`` for every row of ``docs``."""
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = model.table()
        for texts in batches:
            yield score_texts(texts, table, model.bias)

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    score = F.pandas_udf(run, DoubleType()).asNondeterministic()
    return (docs.select(F.col(id_column), score(F.col(text_column)).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
