"""Toxicity categories predicted by a chain of linear classifiers.

The first model sees only the text. Each later one also sees the
probabilities of the categories before it, so it can use that, say, contempt
comes with name-calling. In training those are out-of-fold predictions, made
by models that had not seen the document, as they will be in use.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.features import counted, feature_ids, labelled_sample

BITS = 19
GRAMS = (5, 7)
# Documents with and without the first category that a chain is trained on at most.
TRAINING_DOCS = 900
# Training sees as many toxic documents as clean ones; a corpus has far fewer.
TOXIC = 0.9


def _sigmoid(z: np.ndarray | float):
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _train(docs: list, extra: np.ndarray, y: np.ndarray, epochs: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regression over hashed features and ``extra`` columns, by adaptive gradient steps."""
    weights, seen = np.zeros(1 << BITS, np.float32), np.full(1 << BITS, 1e-4, np.float32)
    more, more_seen = np.zeros(extra.shape[1], np.float64), np.full(extra.shape[1], 1e-4)
    random = np.random.default_rng(5)
    for _ in range(epochs):
        for i in random.permutation(len(docs)):
            ids, x = docs[i]
            error = _sigmoid(weights[ids] @ x + extra[i] @ more) - y[i]
            if abs(error) < 0.02:
                continue
            step = error * x
            seen[ids] += step * step
            weights[ids] -= 0.1 * step / np.sqrt(seen[ids])
            step = error * extra[i]
            more_seen += step * step
            more -= 0.1 * step / np.sqrt(more_seen)
    return weights, more


def _predict(docs: list, extra: np.ndarray, model: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    return np.array([_sigmoid(model[0][ids] @ x + e @ model[1]) for (ids, x), e in zip(docs, extra)])


@dataclass
class ToxicityChain:
    """``weights`` by feature and category, and ``links``: bias and pull of earlier categories."""

    categories: list[str]
    weights: np.ndarray
    links: list[np.ndarray]

    def score(self, text: str | None) -> list[float]:
        """Probability of each category; a text without features gets those of the biases."""
        total, n = np.zeros(len(self.categories)), 0
        for ids in feature_ids(text, BITS, True, GRAMS):
            total += [column[ids].sum(dtype=np.float64) for column in self.weights]
            n += len(ids)
        known = [1.0]
        for z, link in zip(total / np.sqrt(max(n, 1)), self.links):
            known.append(float(_sigmoid(z + np.dot(known, link))))
        return known[1:]


def train_chain(texts: list[str | None], labels: np.ndarray, categories: list[str], folds: int = 3) -> ToxicityChain:
    """Fit one model per category, in order; ``labels`` has a column of 0 and 1 for each."""
    docs = []
    for t in texts:
        ids, counts = counted(t, BITS, True, GRAMS)
        docs.append((ids, counts / np.sqrt(max(counts.sum(), 1))))
    known, models = np.ones((len(docs), 1)), []
    fold = np.arange(len(docs)) % folds
    for k in range(len(categories)):
        y = labels[:, k].astype(float)
        models.append(_train(docs, known, y))
        if k + 1 == len(categories):
            break
        guess = np.zeros(len(docs))
        for f in range(folds):
            learn, rest = np.flatnonzero(fold != f), np.flatnonzero(fold == f)
            part = _train([docs[i] for i in learn], known[learn], y[learn])
            guess[rest] = _predict([docs[i] for i in rest], known[rest], part)
        known = np.column_stack([known, guess])
    weights = np.stack([m[0] for m in models]) if models else np.zeros((0, 1 << BITS), np.float32)
    return ToxicityChain(categories, weights, [m[1] for m in models])


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], size: int = TRAINING_DOCS) -> ToxicityChain:
    """Train on at most ``size`` documents with the first category and as many without it.

    ``labels`` has ``doc_id`` and a column of 0 and 1 for each category; rows
    with a null among them are left out. Without labels all scores are 0.5.
    """
    first = F.col(categories[0])
    sample = pd.concat([labelled_sample(docs, labels.where(first == v), categories, size) for v in (1, 0)])
    sample = sample.sample(frac=1, random_state=3)
    return train_chain(list(sample["text"]), sample[categories].to_numpy(), categories)


def score_toxicity(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """``doc_id`` and, per category, its probability, for each row.

    Only the text counts. Null and empty texts get the categories' base rates,
    repeated rows equal scores; an empty table gives none.
    """
    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            out = pd.DataFrame([chain.score(t) for t in f["text"]], columns=chain.categories, dtype=float)
            out.insert(0, "doc_id", f["doc_id"].to_numpy())
            yield out

    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = ", ".join(f"`{c}` double" for c in chain.categories)
    return docs.select("doc_id", "text").mapInPandas(scored, f"doc_id {kind}, {fields}")


def toxicity_report(docs: DataFrame, labels: DataFrame, categories: list[str]) -> DataFrame:
    """Every document's category probabilities, and ``is_toxic`` from the first of them."""
    chain = fit_chain(docs, labels, categories)
    return score_toxicity(docs, chain).withColumn("is_toxic", F.col(categories[0]) >= TOXIC)
