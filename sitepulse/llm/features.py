"""Hashed word and character n-gram features of texts, for models trained with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.hashing import VISIBLE, text_bytes, word_hashes

_BLOCK = 1 << 20


def feature_ids(text: str | None, bits: int, lower: bool, grams: tuple[int, ...]) -> Iterator[np.ndarray]:
    """Ids below 2^bits of a text's words and of its runs of ``grams`` bytes.

    A word that equals the one before it also counts as a feature of its own,
    0, whatever the word is. Long texts come in several arrays, so memory
    stays bounded; a null or empty text gives none.
    """
    data = text_bytes(text, lower)
    if not len(data):
        return
    words = word_hashes(data, VISIBLE)
    yield (words >> np.uint64(64 - bits)).astype(np.int32)
    again = int((words[1:] == words[:-1]).sum())
    if again:
        yield np.zeros(again, np.int32)
    for n in grams:
        for low in range(0, len(data) - n + 1, _BLOCK):
            part = data[low:low + _BLOCK + n - 1].astype(np.uint32)
            size = len(part) - n + 1
            ids = np.full(size, n, np.uint32)
            for k in range(n):
                ids *= np.uint32(0x01000193)
                ids ^= part[k:k + size]
            ids *= np.uint32(0x9E3779B1)
            yield (ids >> np.uint32(32 - bits)).astype(np.int32)


def counted(text: str | None, bits: int, lower: bool, grams: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """A text's distinct feature ids and how often each occurs."""
    parts = list(feature_ids(text, bits, lower, grams))
    if not parts:
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    ids, counts = np.unique(np.concatenate(parts), return_counts=True)
    return ids, counts.astype(np.float32)


def labelled_sample(docs: DataFrame, labels: DataFrame, columns: list[str], size: int):
    """Texts and labels of at most ``size`` labelled documents, as a pandas frame.

    The choice goes by a hash of ``doc_id``, so reruns train on the same rows.
    Rows with a null label are left out.
    """
    chosen = (
        labels.dropna(subset=["doc_id", *columns]).select("doc_id", *columns)
        .orderBy(F.xxhash64("doc_id"), *columns).limit(size))
    # At most `size` rows of ids and labels.
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "text").toPandas())
