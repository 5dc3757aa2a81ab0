"""A text quality classifier: learned subword vectors, averaged per document.

Words and character n-grams are hashed to rows of a table of vectors. A
document is the average of its rows, a softmax layer turns that into class
probabilities, and stochastic gradient descent learns both.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.columns import table
from sitepulse.llm.features import counted, feature_ids, labelled_sample

BITS = 18
GRAMS = (3, 4)
# Documents that a model is trained on at most.
TRAINING_DOCS = 1500
# Scores from here on count as good.
ACCEPT = 0.3


@dataclass
class QualityModel:
    """What scoring needs: each feature's pull towards class 1, and the bias."""

    pull: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability of class 1; without any features the bias alone decides."""
        total, n = 0.0, 0
        for ids in feature_ids(text, BITS, False, GRAMS):
            total += float(self.pull[ids].sum(dtype=np.float64))
            n += len(ids)
        return float(1 / (1 + np.exp(-np.clip(self.bias + total / max(n, 1), -30, 30))))


def train(texts: list[str | None], labels: list[int], width: int = 8, epochs: int = 7,
          rate: float = 0.5, seed: int = 7) -> QualityModel:
    """Learn vectors and output layer; with labels of one class only, the score is constant."""
    y = np.asarray(labels, int)
    share = float(np.clip(y.mean(), 0.01, 0.99)) if len(y) else 0.5
    if len(set(labels)) < 2:
        return QualityModel(np.zeros(1 << BITS, np.float32), float(np.log(share / (1 - share))))
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (1 << BITS, width)).astype(np.float32)
    out = random.normal(0, 0.1, (width, 2)).astype(np.float32)
    bias = np.log(np.array([1 - share, share], np.float32))
    docs = [counted(t, BITS, False, GRAMS) for t in texts]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(len(docs)):
            ids, counts = docs[i]
            part = counts / max(counts.sum(), 1)
            rows = vectors[ids]
            mean = part @ rows
            z = mean @ out + bias
            p = np.exp(z - z.max())
            p /= p.sum()
            p[y[i]] -= 1
            back = out @ p
            out -= step * np.outer(mean, p)
            bias -= 0.1 * step * p
            # Shares of an average are tiny; their root keeps rare features learning.
            vectors[ids] = rows - step * np.sqrt(part)[:, None] * back
    return QualityModel((vectors @ (out[:, 1] - out[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, column: str = "quality", size: int = TRAINING_DOCS) -> QualityModel:
    """Train on at most ``size`` labelled documents; rows without a label are left out."""
    sample = labelled_sample(docs, labels, [column], size)
    return train(list(sample["text"]), [int(x) for x in sample[column]])


def quality_of(text: str, model: QualityModel) -> Column:
    """The score of a text column. Null and empty texts get that of a document without features."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype=float)

    return score(F.col(text))


def reject_low_quality(docs: DataFrame, model: QualityModel, least: float = ACCEPT) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, with all their columns."""
    return docs.where(quality_of("text", model) >= least)


def held_out() -> Column:
    """A fifth of the documents, by a checksum of their id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that are not held out."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = fit(docs, labels.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), quality_of("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPT).cast("int"))
