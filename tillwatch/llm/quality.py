"""Score the quality of texts with a classifier learnt from positives and unlabelled text.

The classifier is logistic over properties of the whole text: its characters,
repetition and the shape of words and lines. Training takes texts that are trusted
to be good and a sample of unlabelled ones, in which an estimated share, the class
prior, is good too. The risk on bad texts is that on unlabelled ones less the part
that good ones cause; the non-negative estimator keeps this difference from going
below zero, which would reward overfitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most texts of each kind, positive and unlabelled, that training takes.
SAMPLE = 8000
#: A document with this remainder of crc32(doc_id) by ``FOLDS`` is held out from training.
FOLDS, HELD_OUT = 5, 0

MARKS = [c for c in range(33, 127) if not chr(c).isalnum()]
STEPS = (0.02, 0.1, 0.3)


def text_features(text: str) -> np.ndarray:
    """Properties of a whole text, each roughly between 0 and 1."""
    raw = text.encode()
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size, words, lines = max(1, len(raw)), text.split(), text.splitlines()
    letters = max(1, counts[65:91].sum() + counts[97:123].sum())
    many = max(1, len(words))
    upper = counts[65:91].sum() / letters
    again = sum(map(eq, words, words[1:])) / many
    marks = counts[MARKS].sum() / size
    shares = [upper, again, marks, counts[48:58].sum() / size, 1 - len(set(lines)) / max(1, len(lines))]
    shape = [counts[128:].sum() / size, len(set(words)) / many, min(1.0, len(raw) / many / 20), np.log1p(len(words)) / 12, min(1.0, len(lines) / many), float(not words)]
    return np.concatenate([np.sqrt(counts[MARKS] / size), shares, shape, *[np.greater(shares, s) for s in STEPS]]).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


class QualityModel:
    """Weights over standardised features."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, weights: np.ndarray):
        self.mean, self.scale, self.weights = mean, scale, weights

    def score(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        return sigmoid(x @ self.weights[:-1] + self.weights[-1])


def train(positive: np.ndarray, unlabelled: np.ndarray, prior: float, penalty: float = 1e-3, turns: int = 600) -> QualityModel:
    """Minimise the non-negative unbiased risk under logistic loss.

    ``prior`` is the share of good texts among the unlabelled ones. Where the
    estimated risk on bad texts drops below zero, a step raises it again.
    """
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    good, any_ = (np.c_[np.clip((x - mean) / scale, -8, 8), np.ones(len(x))] for x in (positive, unlabelled))
    theta = np.zeros(good.shape[1])
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for turn in range(1, turns + 1):
        p, u = good @ theta, any_ @ theta
        bad_risk = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        bad_slope = any_.T @ sigmoid(u) / len(any_) - prior * (good.T @ sigmoid(p)) / len(good)
        if bad_risk >= 0:
            slope = bad_slope - prior * (good.T @ sigmoid(-p)) / len(good) + penalty * theta
        else:
            slope = -bad_slope
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        theta -= 0.03 * (first / (1 - 0.9**turn)) / (np.sqrt(second / (1 - 0.999**turn)) + 1e-8)
    return QualityModel(mean, scale, theta)


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure the classifier; never for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Train on at most ``sample`` good and as many unlabelled documents.

    ``labels`` has doc_id and quality, 1 for good. Held-out documents take no part.
    Unlabelled text is drawn from all other documents, by hash of the id. The
    labelled rows are a random sample, so the share of good ones among them
    estimates the class prior. Without good documents, every text scores 0.5.
    """
    known = labels.where(F.col("quality").isNotNull() & ~is_held_out(F.col("doc_id")))
    prior = known.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    order = F.xxhash64("doc_id")
    good = known.where("quality = 1").select("doc_id").distinct().orderBy(order, "doc_id").limit(sample)
    other = docs.select("doc_id").where(~is_held_out(F.col("doc_id"))).orderBy(order, "doc_id").limit(sample)
    chosen = good.withColumn("good", F.lit(1)).union(other.withColumn("good", F.lit(0)))
    # At most 2 * sample ids, so every executor can hold them.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen.groupBy("doc_id").agg(F.collect_set("good").alias("kinds"))), "doc_id")
    width = len(text_features(""))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(t.as_py() or "").tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["kinds", "features"])

    found = texts.select("kinds", "text").mapInArrow(described, "kinds array<int>, features binary").toPandas()
    matrix = np.frombuffer(b"".join(found["features"]), np.float32).reshape(-1, width)
    is_good, is_other = (np.array([k in kinds for kinds in found["kinds"]], bool) for k in (1, 0))
    if not is_good.any() or not is_other.any():
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width + 1))
    # Rows come in any order; sorted, they give the same model in every run.
    positive, unlabelled = (m[np.lexsort(m.T)] for m in (matrix[is_good].astype(float), matrix[is_other].astype(float)))
    return train(positive, unlabelled, prior)


def quality_score(text: Column, model: QualityModel) -> Column:
    """The score of a text, 0 to 1, higher for better. Null texts score like empty ones."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype="float64")
        return pd.Series(model.score(np.stack([text_features(t or "") for t in texts])))

    return scored(text)
