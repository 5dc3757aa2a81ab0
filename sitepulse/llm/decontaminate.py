"""Detection of benchmark passages in documents by winnowed fingerprints.

Of the hashes of all runs of k words, the smallest in each window of w
neighbours is kept. Two texts that share k + w - 1 words in a row therefore
share a fingerprint, so joining fingerprints misses no such passage. The
documents found are then compared with the items word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.columns import stored, table
from sitepulse.llm.hashing import PLAIN, hash_texts, window_hashes

# Words in a row that count as copied, and words under one fingerprint.
SPAN = 13
GRAM = 5
# Sides up to this many rows or bytes of text are broadcast, larger ones shuffled.
SMALL_ROWS = 1_000_000
SMALL_BYTES = 32 << 20


def winnow(words: np.ndarray, span: int) -> np.ndarray:
    """The fingerprints of a text for passages of ``span`` words, without repeats."""
    gram = min(GRAM, span)
    least, window = window_hashes(words, gram), span - gram + 1
    if len(least) < window:
        return least[:0]
    covered = 1
    while covered < window:
        step = min(covered, window - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return np.unique(least[np.r_[True, least[1:] != least[:-1]]])


def _fingerprints(texts: DataFrame, key: str, spans: list[int]) -> DataFrame:
    """``key`` and ``print`` for every fingerprint of every text at each span length."""
    def made(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            prints = [np.concatenate([winnow(w, s) ^ np.uint64(s) for s in spans]).view(np.int64)
                      for w in hash_texts(list(f["text"]), PLAIN)]
            yield pd.DataFrame({key: f[key], "prints": prints})

    kind = texts.schema[key].dataType.simpleString()
    return texts.select(key, "text").mapInPandas(made, f"{key} {kind}, prints array<long>").select(
        key, F.explode("prints").alias("print"))


def _word_count(texts: DataFrame) -> DataFrame:
    """Items with at least one word, and the passage length each is searched by."""
    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            f["span"] = [min(SPAN, len(w)) for w in hash_texts(list(f["text"]), PLAIN)]
            yield f[f["span"] > 0]

    # An item without an id goes by its text.
    key = F.xxhash64("item_id", F.when(F.col("item_id").isNull(), F.col("text"))).alias("item_key")
    return texts.select(key, F.col("item_id").cast("string").alias("id"), "text").mapInPandas(
        counted, "item_key long, id string, text string, span int")


def _hits(words: np.ndarray, items: list[np.ndarray]) -> tuple[np.ndarray, list[bool]]:
    """Which words of a document lie in a passage of an item, and which items have one."""
    hit, found = np.zeros(len(words) + 1, np.int64), []
    windows: dict[int, np.ndarray] = {}
    for item in items:
        span = min(SPAN, len(item))
        if span not in windows:
            windows[span] = window_hashes(words, span)
        at = np.flatnonzero(np.isin(windows[span], window_hashes(item, span)))
        np.add.at(hit, at, 1)
        np.add.at(hit, at + span, -1)
        found.append(bool(len(at)))
    return np.cumsum(hit[:-1]) > 0, found


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of each document is copied from benchmark items.

    Words are runs of letters and digits, A-Z in lower case. A passage is 13
    words of an item in a row; an item with fewer is one passage. Returns one
    row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside copied
    passages), ``item_ids`` (those copied from, in text order) and
    ``contaminated`` (at least a twentieth of the words are hit).

    Null and wordless texts have no words and no hits, wordless items match
    nothing. Items with a null id count as any other, but ``item_ids`` can't name
    them. Repeated rows fare alike; items that share an id count as one. Empty tables give no rows or no hits.
    """
    known = stored(_word_count(items), "benchmark-items")
    spans = sorted(r["span"] for r in known.select("span").distinct().collect())
    # Each item is searched by its own length; there are at most 13 lengths.
    prints = [_fingerprints(known.where(F.col("span") == s), "item_key", [s]) for s in spans]
    found = None
    for p in prints:
        found = p if found is None else found.union(p)
    if found is None:
        matches = docs.select("doc_id", F.lit(None).cast("array<struct<id:string,text:string>>").alias("items")).limit(0)
    else:
        marks = stored(found.distinct(), "benchmark-prints")
        marks = F.broadcast(marks) if marks.count() <= SMALL_ROWS else marks
        pairs = _fingerprints(docs, "doc_id", spans).join(marks, "print").select("doc_id", "item_key").distinct()
        texts = known.select("item_key", "id", "text")
        if texts.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0] <= SMALL_BYTES:
            texts = F.broadcast(texts)
        matches = stored(pairs.join(texts, "item_key").groupBy("doc_id").agg(
            F.collect_set(F.struct("id", "text")).alias("items")), "benchmark-matches")
        size = matches.agg(F.sum(F.length(F.to_json("items")))).first()[0] or 0
        matches = F.broadcast(matches) if size <= SMALL_BYTES else matches
    matches = matches.withColumnRenamed("doc_id", "of")
    joined = docs.select("doc_id", "text").join(matches, F.col("doc_id").eqNullSafe(F.col("of")), "left")

    def marked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            rows = []
            for words, given in zip(hash_texts(list(f["text"]), PLAIN), f["items"]):
                given = [] if given is None else list(given)
                hit, copied = _hits(words, list(hash_texts([x["text"] for x in given], PLAIN)))
                rows.append((len(words), int(hit.sum()), sorted({x["id"] for x, c in zip(given, copied) if c and x["id"] is not None})))
            out = pd.DataFrame(rows, columns=["n_words", "n_hit", "item_ids"])
            out.insert(0, "doc_id", f["doc_id"].to_numpy())
            yield out

    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.select("doc_id", "text", "items").mapInPandas(
        marked, f"doc_id {kind}, n_words long, n_hit long, item_ids array<string>").withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, copied words, the items they come from, and the verdict."""
    found = find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
