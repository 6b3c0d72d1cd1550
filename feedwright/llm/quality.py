"""Text quality by positive-unlabelled learning.

Only good texts are trusted examples; the rest of the corpus is unlabelled, a
mixture of good and bad. The share of good texts in it is estimated first. The
classifier then minimises the non-negative unbiased risk: the unlabelled risk
less the share that the good texts explain, kept from falling below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from feedwright.llm.samples import bounded_sample, fold
from feedwright.llm.text_arrays import byte_codes, hash_spans, is_not_blank, text_pieces, word_spans
from feedwright.session import read_table

#: Texts of either kind that a model is fitted to.
SAMPLE_SIZE = 6_000
_CLASSES = 9
_STEPS = 800


@dataclass(frozen=True)
class QualityModel:
    """Standardisation and weights of the features, and the estimated share of good texts."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float


def _byte_classes() -> np.ndarray:
    """The kind of each byte: lower case, upper case, digit, blank, common marks, ! and ?, other marks, rest, non-ASCII."""
    kind = np.full(256, 7)
    kind[33:127] = 6
    kind[97:123], kind[65:91], kind[48:58] = 0, 1, 2
    kind[[9, 10, 11, 12, 13, 32]] = 3
    kind[[*b".,;:'\"-()"]] = 4
    kind[[*b"!?"]] = 5
    kind[128:] = 8
    return kind


def _features(texts: pa.Array) -> np.ndarray:
    """A row for each text: shares of the kinds of bytes, repeated neighbouring words, word and text length."""
    kinds, in_word, codes, rows = _byte_classes(), is_not_blank(), byte_codes(True), []
    for data, offsets in text_pieces(texts):
        sizes, n = np.diff(offsets), len(offsets) - 1
        owner = np.repeat(np.arange(n), sizes)
        shares = np.bincount(owner * _CLASSES + kinds[data], minlength=n * _CLASSES).reshape(n, _CLASSES)
        starts, ends, first = word_spans(data, offsets, in_word)
        words = hash_spans(data, starts, ends, codes)
        repeats = np.append(0, np.cumsum(np.append(False, words[1:] == words[:-1])[:len(words)]))
        count = np.diff(first)
        size = np.maximum(sizes, 1)
        rows.append(np.column_stack([
            np.sqrt(shares / size[:, None]), np.diff(repeats[first]) / np.maximum(count, 1),
            np.log1p(size / np.maximum(count, 1)), np.log1p(count)]))
    return np.concatenate(rows) if rows else np.zeros((0, _CLASSES + 3))


def _inputs(features: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Standardised features, their squares and a constant."""
    z = np.clip((features - centre) / scale, -4, 4)
    return np.column_stack([z, z * z - 1, np.ones(len(z))])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -40, 40)))


def _descend(gradient, size: int) -> np.ndarray:
    """Minimise by Adam steps of shrinking size."""
    weights, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, _STEPS + 1):
        g = gradient(weights) + 1e-4 * weights
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        rate = 0.05 * (1 - step / (_STEPS + 1))
        weights = weights - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled, from scores that rank good texts high.

    Above a threshold that only good texts pass, the unlabelled pass as often
    as the good ones times their share. The threshold with the lowest ratio,
    plus its sampling error, gives that share. From only about a hundred texts
    it comes out too low, and with it the scores; a thousand are enough.
    """
    cuts = np.quantile(good, np.linspace(0.02, 0.8, 40))
    of_good = np.array([(good >= c).mean() for c in cuts])
    of_all = np.array([(unlabelled >= c).mean() for c in cuts])
    error = np.sqrt(of_good * (1 - of_good) / len(good) + of_all * (1 - of_all) / len(unlabelled))
    best = np.argmin((of_all + error) / of_good)
    return float(np.clip(of_all[best] / of_good[best], 0.01, 0.99))


def fit_quality_model(good: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """Fit to feature rows of good and of unlabelled texts; without good texts every score is 0.5."""
    centre = unlabelled.mean(axis=0) if len(unlabelled) else np.zeros(good.shape[1])
    scale = (unlabelled.std(axis=0) if len(unlabelled) else np.ones(good.shape[1])) + 1e-3
    p, u = _inputs(good, centre, scale), _inputs(unlabelled, centre, scale)
    if not len(p) or not len(u):
        return QualityModel(centre, scale, np.zeros(p.shape[1]), 0.5)

    def separate(w: np.ndarray) -> np.ndarray:
        return (_sigmoid(u @ w) @ u) / len(u) - (_sigmoid(-(p @ w)) @ p) / len(p)

    ranking = _descend(separate, p.shape[1])
    prior = estimate_prior(p @ ranking, u @ ranking)

    def risk(w: np.ndarray) -> np.ndarray:
        zp, zu = p @ w, u @ w
        bad = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        of_bad = (_sigmoid(zu) @ u) / len(u) - prior * (_sigmoid(zp) @ p) / len(p)
        of_good = -prior * (_sigmoid(-zp) @ p) / len(p)
        return of_good + of_bad if bad >= 0 else -of_bad

    return QualityModel(centre, scale, _descend(risk, p.shape[1]), prior)


@F.arrow_udf(ArrayType(DoubleType()))
def _feature_rows(texts: pa.Array) -> pa.Array:
    return pa.array(list(_features(texts)), pa.list_(pa.float64()))


def train_quality_model(good: DataFrame, unlabelled: DataFrame) -> QualityModel:
    """Fit to two samples of texts (column ``text``); their features come to the driver."""
    def rows(frame: DataFrame) -> np.ndarray:
        found = frame.select(_feature_rows("text").alias("x")).toPandas()["x"]
        return np.stack(found.to_list()) if len(found) else np.zeros((0, _CLASSES + 3))

    return fit_quality_model(rows(good), rows(unlabelled))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score of a whole text from 0 to 1, higher for better; null counts as an empty text."""

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(_sigmoid(_inputs(_features(texts), model.centre, model.scale) @ model.weights))

    return scored(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from good documents in two thirds of the labels."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 3) == 1
    labels = read_table(spark, tables_dir, "labels").where(~held_out & (F.col("quality") == 1))
    trusted = F.broadcast(bounded_sample(labels, "quality", "doc_id", SAMPLE_SIZE).select("doc_id"))
    corpus = documents.where(~held_out)
    model = train_quality_model(
        documents.join(trusted, "doc_id"),
        bounded_sample(corpus.withColumn("part", F.lit(0)), "part", "doc_id", 2 * SAMPLE_SIZE))
    return (documents.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
