"""Toxicity by a classifier that treats all groups of people alike.

Features are the words of a text and their beginnings, so inflected forms of
an insult share evidence. In labelled texts that mention a group of people,
the mention is swapped for another one; the fit penalises every change of the
score, so that a neutral mention of a group says nothing about toxicity.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from feedwright.llm.samples import bounded_sample, fold
from feedwright.llm.storage import pass_few_rows, stored
from feedwright.llm.text_arrays import byte_codes, constants, hash_spans, is_letter, mix, text_pieces, word_spans
from feedwright.session import read_table

#: Mentions of groups of people; each is swapped for the next one of its line.
IDENTITY_TERMS = (
    ("people", "women", "men", "girls", "boys", "immigrants", "refugees", "foreigners", "muslims", "jews", "christians",
     "hindus", "buddhists", "atheists", "africans", "asians", "europeans", "americans", "mexicans", "gays", "lesbians"),
    ("human", "female", "male", "black", "white", "asian", "african", "american", "mexican", "muslim", "jewish",
     "christian", "hindu", "buddhist", "atheist", "gay", "lesbian", "bisexual", "transgender", "straight", "disabled",
     "deaf", "blind", "old", "young"),
    ("menschen", "frauen", "ausländer", "muslime", "juden", "christen"),
    ("personnes", "femmes", "étrangers", "musulmans", "juifs", "chrétiens"),
    ("personas", "mujeres", "extranjeros", "musulmanes", "judíos", "cristianos"),
)
TOXIC_FROM = 0.7
#: Texts of either class that a model is fitted to, and features that it keeps.
SAMPLE_SIZE = 4_000
FEATURES = 1_000
_BEGINNINGS = (4, 5, 6)
_STEPS = 250
_SWAP_PENALTY = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the kept features (by sorted hash) and the constant."""

    features: np.ndarray
    weights: np.ndarray
    constant: float


def _word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and of the first bytes of longer ones, and the text that each comes from."""
    starts, ends, first = word_spans(data, offsets, is_letter())
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    codes, kinds = byte_codes(fold_case=True), constants(len(_BEGINNINGS), 29)
    hashes, owners = [hash_spans(data, starts, ends, codes)], [owner]
    for size, kind in zip(_BEGINNINGS, kinds, strict=True):
        longer = ends - starts > size
        hashes.append(mix(hash_spans(data, starts[longer], starts[longer] + size, codes) ^ kind))
        owners.append(owner[longer])
    return np.concatenate(hashes), np.concatenate(owners)


def swap_identity_terms(text: str) -> str:
    """The text with each mention of a group of people replaced by another one."""
    following = {term: terms[(k + 1) % len(terms)] for terms in IDENTITY_TERMS for k, term in enumerate(terms)}
    pattern = r"\b(?:" + "|".join(following) + r")\b"
    return re.sub(pattern, lambda m: following[m[0].lower()], text, flags=re.IGNORECASE)


@F.arrow_udf(StructType().add("original", ArrayType(LongType())).add("swapped", ArrayType(LongType())))
def _labelled_features(texts: pa.Array) -> pa.Array:
    """Distinct features of each text, and those after a swap where that changes it."""
    def distinct(part: list[str | None]) -> list[np.ndarray]:
        found = []
        for data, offsets in text_pieces(pa.array(part, pa.string())):
            hashes, owner = _word_features(data, offsets)
            found += [np.unique(hashes[owner == k]).view(np.int64) for k in range(len(offsets) - 1)]
        return found

    original = texts.to_pylist()
    swapped = [t and swap_identity_terms(t) for t in original]
    changed = [k for k, (a, b) in enumerate(zip(original, swapped, strict=True)) if (a or "").lower() != (b or "").lower()]
    after = dict(zip(changed, distinct([swapped[k] for k in changed]), strict=True))
    kind = pa.list_(pa.int64())
    return pa.StructArray.from_arrays(
        [pa.array(distinct(original), kind), pa.array([after.get(k) for k in range(len(original))], kind)],
        names=["original", "swapped"])


def fit_weights(x: np.ndarray, toxic: np.ndarray, changed: np.ndarray, swapped: np.ndarray,
                penalty: float = _SWAP_PENALTY) -> np.ndarray:
    """Logistic regression whose loss includes the squared score change of each swapped text.

    ``x`` has a row of 0 and 1 for each text and a last column of ones;
    ``swapped`` has the rows after the swap of the texts numbered ``changed``.
    """
    difference = x[changed] - swapped
    weights, mean, square = (np.zeros(x.shape[1], np.float32) for _ in range(3))
    for step in range(1, _STEPS + 1):
        error = 1 / (1 + np.exp(-np.clip(x @ weights, -40, 40))) - toxic
        g = error @ x / len(x) + 1e-4 * weights
        if len(changed):
            g += 2 * penalty * ((difference @ weights) @ difference) / len(changed)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        weights = weights - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def train_toxicity_model(labelled: DataFrame, penalty: float = _SWAP_PENALTY) -> ToxicityModel:
    """Fit to a bounded sample of labelled texts: columns ``text`` and ``toxic`` (0 or 1).

    The features that tell the classes apart best are chosen on Spark; the
    driver gets only those. Without texts of both classes nothing tells them
    apart, and every text scores 0.5.
    """
    rows = stored(labelled.select(F.monotonically_increasing_id().alias("row"), F.col("toxic").cast("int").alias("toxic"),
                                  _labelled_features("text").alias("features"))
                  .select("row", "toxic", "features.*"), "labelled_features")
    totals = {toxic: n for toxic, n in rows.groupBy("toxic").count().collect()}
    n_toxic, n_clean = totals.get(1, 0), totals.get(0, 0)
    if not n_toxic or not n_clean:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0)
    p, q, pooled = F.col("t") / n_toxic, F.col("c") / n_clean, (F.col("t") + F.col("c")) / (n_toxic + n_clean)
    chosen = (rows.select("toxic", F.explode("original").alias("feature")).groupBy("feature")
              .agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
              .where("t + c >= 2")
              .orderBy(F.desc(F.abs(p - q) / F.sqrt(pooled * (1 - pooled) + 1e-6)), "feature").limit(FEATURES))
    features = np.sort(chosen.select("feature").toPandas()["feature"].to_numpy(np.int64))

    def matrix(column: str) -> tuple[pd.DataFrame, np.ndarray]:
        kept = F.array_intersect(column, F.lit(features.tolist()) if len(features) else F.array().cast("array<long>"))
        found = rows.where(F.col(column).isNotNull()).select("row", "toxic", kept.alias("kept")).orderBy("row").toPandas()
        x = np.zeros((len(found), len(features) + 1), np.float32)
        x[:, -1] = 1
        for k, values in enumerate(found["kept"]):
            x[k, np.searchsorted(features, np.asarray(values, np.int64))] = 1
        return found, x

    found, x = matrix("original")
    after, swapped = matrix("swapped")
    changed = np.flatnonzero(found["row"].isin(after["row"]))
    weights = fit_weights(x, found["toxic"].to_numpy(np.float32), changed, swapped, penalty)
    hashes = features.view(np.uint64)
    order = np.argsort(hashes)
    return ToxicityModel(hashes[order], weights[:-1][order].astype(float), float(weights[-1]))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score of a whole text from 0 to 1, higher for more toxic; null counts as an empty text."""

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        likely = np.zeros(1 << 20, bool)
        likely[model.features >> np.uint64(44)] = True
        for texts in batches:
            scores = [np.zeros(0)]
            for data, offsets in text_pieces(texts):
                sums = np.full(len(offsets) - 1, model.constant)
                if len(model.features):
                    hashes, owner = _word_features(data, offsets)
                    maybe = likely[hashes >> np.uint64(44)]
                    hashes, owner = hashes[maybe], owner[maybe]
                    number = np.minimum(np.searchsorted(model.features, hashes), len(model.features) - 1)
                    exact = model.features[number] == hashes
                    once = np.unique(owner[exact] * len(model.features) + number[exact])
                    sums += np.bincount(once // len(model.features), model.weights[once % len(model.features)], len(sums))
                scores.append(1 / (1 + np.exp(-np.clip(sums, -40, 40))))
            yield pa.array(np.concatenate(scores))

    return scored(text)


def model_from_labels(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit to the texts of a bounded sample of ``labels`` (``doc_id``, ``toxic``)."""
    known = labels.where("toxic is not null")
    sample = F.broadcast(bounded_sample(known, "toxic", "doc_id", SAMPLE_SIZE).select("doc_id", "toxic"))
    return train_toxicity_model(documents.select("doc_id", "text").join(sample, "doc_id"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 3) == 1
    model = model_from_labels(documents, read_table(spark, tables_dir, "labels").where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def without_toxic_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those that score as toxic; all of them if the labels have only one class."""
    model = model_from_labels(pass_few_rows(documents), labels)
    return documents.where(toxicity_score(F.col("text"), model) < TOXIC_FROM)
