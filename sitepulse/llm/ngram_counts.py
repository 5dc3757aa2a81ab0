"""Corpus-wide counts of the words and word pairs of each document.

Counting by row would shuffle every token. Here documents are dealt into
blocks; a block asks once for each distinct word and pair it holds, as sorted
hashes packed into one row for each range of hashes. A range adds up what all
blocks found and answers each block in the order of its question, so answers
carry counts alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.hashing import VISIBLE, hash_texts, mixed

# Characters of text in a block, about.
BLOCK_CHARS = 5_000_000
# Stands for the end of a text; also what the first word of a text follows.
END = np.uint64(0x9E3779B97F4A7C15)
_ONE = np.uint64(1)
# Pairs are told apart by 55 bits, which saves a byte for each pair that is shuffled.
_PAIR = ~np.uint64(0x1FF)


def pack(values: np.ndarray) -> bytes:
    """Integers as planes of bytes, as many as the largest needs, after the number of planes.

    Small values so take little room, and less still when compressed.
    """
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width]
    return bytes([width]) + np.ascontiguousarray(planes).tobytes()


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :len(planes)] = planes.T
    return out.view("<u8").ravel()


def token_keys(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens and of each token with the one before it, and the number of tokens of each text.

    Tokens are words between ASCII white space, A-Z in lower case, then one
    end. Hashes of single tokens are odd, those of pairs even.
    """
    words = [np.r_[h, END] for h in hash_texts(texts, VISIBLE)]
    tokens = np.concatenate(words) if words else np.zeros(0, np.uint64)
    before = np.r_[END, tokens[:-1]]
    return tokens | _ONE, mixed(before * np.uint64(3) + tokens) & _PAIR, np.array([len(w) for w in words], np.int64)


def _ask(ranges: int):
    def ask(frame: pd.DataFrame) -> pd.DataFrame:
        single, pairs, sizes = token_keys(list(frame["text"]))
        learn = np.repeat(frame["learn"].to_numpy(bool), sizes)
        keys, at = np.unique(np.concatenate([single, pairs]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([learn, learn]), len(keys)).astype(np.uint64)
        # Ranges split the hashes evenly, in order.
        part = (keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
        cuts = np.searchsorted(part, np.arange(ranges + 1))
        rows = [(r, pack(np.diff(keys[a:b], prepend=np.uint64(0))), pack(counts[a:b]))
                for r, a, b in zip(range(ranges), cuts[:-1], cuts[1:]) if a < b]
        out = pd.DataFrame(rows, columns=["range", "keys", "counts"])
        return out.assign(block=frame["block"].iloc[0])

    return ask


def _answer(frame: pd.DataFrame) -> pd.DataFrame:
    asked = [np.cumsum(unpack(k), dtype=np.uint64) for k in frame["keys"]]
    keys, at = np.unique(np.concatenate(asked), return_inverse=True)
    found = np.concatenate([unpack(c) for c in frame["counts"]])
    totals = np.bincount(at, found, len(keys)).astype(np.uint64)
    cuts = np.cumsum([len(k) for k in asked])[:-1]
    # One of the answers also tells how many different words the range has.
    words = np.zeros(len(frame), np.int64)
    words[0] = ((totals > 0) & (keys & _ONE > 0)).sum()
    return pd.DataFrame({"block": frame["block"], "range": frame["range"], "words": words,
                         "totals": [pack(totals[x]) for x in np.split(at, cuts)]})


def _look_up(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    single, pairs, sizes = token_keys(list(docs["text"]))
    _, at = np.unique(np.concatenate([single, pairs]), return_inverse=True)
    answers = answers.sort_values("range")
    totals = np.concatenate([unpack(t) for t in answers["totals"]])[at]
    cuts = np.cumsum(sizes)[:-1]
    new_words = np.zeros(len(docs), np.int64)
    new_words[0] = answers["words"].sum()
    return pd.DataFrame({
        "doc_id": docs["doc_id"], "learn": docs["learn"], "n_tokens": sizes, "new_words": new_words,
        "word_counts": [pack(x) for x in np.split(totals[:len(single)], cuts)],
        "pair_counts": [pack(x) for x in np.split(totals[len(single):], cuts)]})


def count_ngrams(docs: DataFrame, learn: Column) -> DataFrame:
    """For each row of ``docs``, how often its tokens and pairs of tokens occur where ``learn`` holds.

    Returns ``doc_id``, ``learn``, ``n_tokens``, and packed in the order of the
    text ``word_counts`` and ``pair_counts``, each token with the one before
    it. ``new_words`` adds up to the number of different tokens counted.
    A task holds a block of documents, or a single one that is longer.
    """
    blocks = max(1, (docs.agg(F.sum(F.char_length("text"))).first()[0] or 0) // BLOCK_CHARS)
    # Ids travel as strings, as pandas would round long ones beside nulls.
    dealt = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text", F.coalesce(learn, F.lit(False)).alias("learn"),
                        (F.monotonically_increasing_id() % blocks).alias("block"))
    asked = dealt.groupBy("block").applyInPandas(_ask(max(1, blocks // 2)), "range long, keys binary, counts binary, block long")
    answers = asked.groupBy("range").applyInPandas(_answer, "block long, range long, words long, totals binary")
    counted = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        _look_up, "doc_id string, learn boolean, n_tokens long, new_words long, word_counts binary, pair_counts binary")
    return counted.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
