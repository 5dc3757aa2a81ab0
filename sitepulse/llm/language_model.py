"""Log probabilities of texts under a word pair model smoothed by deleted interpolation.

The probability of a token after another mixes three estimates: how often it
followed that one, how often it occurs at all, and an equal share for every
word. How far each can be trusted depends on how often the one before occurs,
so weights are learned per range of that count: every occurrence in the
training texts is left out of the counts in turn, and expectation-maximisation
finds the weights under which the occurrences left out are likeliest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.columns import stored, table
from sitepulse.llm.ngram_counts import count_ngrams, unpack

# Ranges of a context's count: 0, 1, 2 to 3, 4 to 7, and so on.
CONTEXTS = 64
# Estimates are told apart to a quarter of an octave when weights are learned.
STEPS = 4


def context_range(count: np.ndarray) -> np.ndarray:
    return np.frexp(count)[1]


def _bins(estimate: np.ndarray) -> np.ndarray:
    """0 for an estimate of 0, else one more than its halvings in quarters."""
    with np.errstate(divide="ignore"):
        return np.where(estimate > 0, 1 - np.round(STEPS * np.log2(estimate)), 0).astype(np.int64)


def estimates(words: np.ndarray, pairs: np.ndarray, size: float, left_out: int = 0):
    """Each token's context count and its estimates after the context and on its own.

    ``left_out`` is 1 to leave each occurrence out of the counts. A text
    begins as if after the end of another.
    """
    context = np.r_[words[-1:], words[:-1]] - left_out
    return context, (pairs - left_out) / np.maximum(context, 1), (words - left_out) / max(size - left_out, 1)


def _tally(size: float):
    """Counts the training tokens by context range and rounded estimates."""
    def tally(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            keys = [np.zeros(0, np.int64)]
            for w, p in zip(f["word_counts"], f["pair_counts"]):
                context, after, alone = estimates(unpack(w).astype(float), unpack(p).astype(float), size, 1)
                keys.append((context_range(context) << 20) + (_bins(after) << 10) + _bins(alone))
            key, n = np.unique(np.concatenate(keys), return_counts=True)
            yield pd.DataFrame({"key": key, "n": n})

    return tally


def learn_weights(keys: np.ndarray, n: np.ndarray, equal_share: float, rounds: int = 60) -> np.ndarray:
    """Weights of the three estimates by context range, from tokens tallied by key.

    Each range also counts one made-up token that trusts all estimates
    equally, so no weight is 0. After an unseen context the first one has none.
    """
    context, after, alone = keys >> 20, keys >> 10 & 1023, keys & 1023
    parts = np.stack([np.where(x > 0, 2.0 ** ((1 - x) / STEPS), 0) for x in (after, alone)] + [
        np.full(len(keys), equal_share)], axis=1)
    weights = np.full((CONTEXTS, 3), 1 / 3)
    for _ in range(rounds):
        mixed = weights[context] * parts
        mixed *= (n / mixed.sum(axis=1))[:, None]
        weights = np.stack([np.bincount(context, mixed[:, k], CONTEXTS) for k in range(3)], axis=1) + 1 / 3
        weights /= weights.sum(axis=1, keepdims=True)
    weights[0, 0] = 0
    weights[0] /= weights[0].sum()
    return weights


def _score(size: float, n_words: int, weights: np.ndarray):
    share = 1 / (n_words + 1)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            rows = []
            for w, p in zip(f["word_counts"], f["pair_counts"]):
                words, pairs = unpack(w).astype(float), unpack(p).astype(float)
                context, after, alone = estimates(words, pairs, size)
                use = weights[context_range(context)]
                mixed = use[:, 0] * after + use[:, 1] * (alone if size else share) + use[:, 2] * share
                base = np.log10((words + 0.5) / (size + 0.5 * (n_words + 1)))
                rows.append((int((words > 0).sum()), base.sum(), np.log10(mixed).sum()))
            found = pd.DataFrame(rows, columns=["n_known", "base_score", "score"])
            yield pd.concat([f[["doc_id", "learn", "n_tokens"]].reset_index(drop=True), found], axis=1)

    return score


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """The log10 probability of each row's text, from counts over the rows where ``learn`` holds.

    Returns ``doc_id``, ``learn``, ``n_tokens``, ``n_known`` (tokens that occur
    in training), ``train_tokens``, ``base_score`` (single tokens, half a count
    added to each) and ``score``. Every text has an end as its last token, so
    null and empty texts have one token. Repeated rows count each time and get
    equal scores. Without any text to learn from, scores are 0. An empty table
    gives no rows.
    """
    counted = stored(count_ngrams(docs, learn), "ngram-counts", "zstd")
    size, n_words = counted.agg(F.sum(F.when(F.col("learn"), F.col("n_tokens"))), F.sum("new_words")).first()
    size, n_words = size or 0, n_words or 0
    # The tally has a row for each context range and pair of rounded estimates, however large the corpus.
    tally = counted.where("learn").select("word_counts", "pair_counts").mapInPandas(
        _tally(float(size)), "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).orderBy("key").toPandas()
    weights = learn_weights(tally["key"].to_numpy(np.int64), tally["n"].to_numpy(float), 1 / (n_words + 1))
    scored = counted.select(F.col("doc_id").cast("string"), "learn", "n_tokens", "word_counts", "pair_counts").mapInPandas(
        _score(float(size), n_words, weights),
        "doc_id string, learn boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "learn", "n_tokens",
                         "n_known", F.lit(size).cast("long").alias("train_tokens"), "base_score", "score")


def language_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; a fifth, by a checksum of their id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scored = score_texts(table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), *scored.columns[2:])
