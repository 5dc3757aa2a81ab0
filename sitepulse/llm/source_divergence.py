"""How the vocabulary of a source differs from that of the other sources in its language.

Term counts become smoothed probabilities in units of 1e-9, held per source as
sorted arrays of term ids. Each pair of sources is a task of its own: the ids
of the shorter array are searched for in the longer one, and terms that both,
one or neither of them uses are priced at the difference of their
probabilities. Arrays are cut into blocks of terms, so that no task depends on
the size of the vocabulary. All arithmetic is exact.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.llm.columns import stored, table

# Letters and all non-ASCII characters, as UTF-8 bytes.
TERM = re.compile(rb"[A-Za-z\x80-\xff]+")
_OTHER = re.compile(rb"[^A-Za-z\x80-\xff]")
# Bytes of a text that are split into terms at once.
PIECE = 1 << 20
# Terms that a task counts before it passes them on.
COUNTED = 400_000
# Terms in a block of a source's array.
BLOCK = 512
# Added to each count, so that unseen terms have a probability too.
SMOOTHING = 5


def terms_of(text: str) -> Iterator[list[bytes]]:
    """The terms of a text in order, A-Z in lower case; long texts come in several lists."""
    data = text.encode("utf-8", "surrogatepass").lower()
    low = 0
    while low < len(data):
        cut = _OTHER.search(data, low + PIECE)
        high = cut.start() if cut else len(data)
        yield TERM.findall(data, low, high)
        low = high


def _count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Partial counts per language, source and term: occurrences and documents."""
    uses, docs, held_terms = defaultdict(Counter), defaultdict(Counter), 0

    def flushed() -> Iterator[pd.DataFrame]:
        for (lang, source), n in uses.items():
            if not n:
                continue
            held = docs[lang, source]
            yield pd.DataFrame({"lang": lang, "source": source, "term": [t.decode("utf-8", "replace") for t in n],
                                "n": list(n.values()), "docs": [held[t] for t in n]})
        uses.clear()
        docs.clear()

    for frame in frames:
        for lang, source, text in zip(frame["lang"], frame["source"], frame["text"]):
            own, seen = uses[lang, source], set()
            held_terms -= len(own)
            for terms in terms_of(text):
                own.update(terms)
                seen.update(terms)
            docs[lang, source].update(seen)
            held_terms += len(own)
            if held_terms > COUNTED:
                yield from flushed()
                held_terms = 0
    yield from flushed()


def _share(n: Column, size: Column, terms: Column) -> Column:
    """Smoothed probability in units of 1e-9, rounded down, plus one."""
    above = (n + SMOOTHING).cast("decimal(28,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    below = F.greatest(size + SMOOTHING * terms, F.lit(1)).cast("decimal(28,0)")
    return F.call_function("div", above, below) + 1


def price(ids: np.ndarray, shares: np.ndarray, rest: int, other_ids: np.ndarray, other_shares: np.ndarray,
          other_rest: int, size: int) -> int:
    """Sum of the absolute differences between two sources over the ``size`` terms of a block.

    ``rest`` is the probability of a term that a source doesn't use.
    """
    if len(ids) > len(other_ids):
        ids, shares, rest, other_ids, other_shares, other_rest = other_ids, other_shares, other_rest, ids, shares, rest
    if not len(other_ids):
        return size * abs(rest - other_rest)
    at = np.minimum(np.searchsorted(other_ids, ids), len(other_ids) - 1)
    both = other_ids[at] == ids
    alone = np.ones(len(other_ids), bool)
    alone[at[both]] = False
    return int(np.abs(shares[both] - other_shares[at[both]]).sum() + np.abs(shares[~both] - other_rest).sum()
               + np.abs(other_shares[alone] - rest).sum()
               + (size - len(other_ids) - int((~both).sum())) * abs(rest - other_rest))


def _price_pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for f in frames:
        wide = [f[c].map(lambda x: np.asarray(x, np.int64)) for c in ("ids", "shares", "other_ids", "other_shares")]
        values = [price(a, b, r, c, d, s, n) for a, b, r, c, d, s, n in zip(
            wide[0], wide[1], f["rest"], wide[2], wide[3], f["other_rest"], f["size"])]
        yield f[["lang", "source", "other"]].assign(value=np.array(values, np.int64))


def audit_sources(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """Distances between the sources of each language, and the terms each source overuses.

    ``docs`` has ``lang``, ``source`` and ``text``; other columns play no part.
    A language keeps the terms that at least ``min_docs`` of its documents use.
    Rows of part ``pair`` give a source's distance to each other source of its
    language; rows of part ``term`` its ``top`` terms by how far their
    probability exceeds that in the language. ``rank`` counts from 1 by
    falling ``value``; ties go by ``item``.

    Nulls count as empty strings, and each row is a document, repeats included.
    A source without terms is compared too. A language that keeps no terms has
    distances of 0. An empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = stored(docs.mapInPandas(_count, "lang string, source string, term string, n long, docs long").groupBy(
        "lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    kept = stored(counts.groupBy("lang", "term").agg(F.sum("n").alias("n_lang"), F.sum("docs").alias("docs")).where(
        F.col("docs") >= min_docs).drop("docs"), "kept-terms")
    langs = docs.select("lang").distinct().join(
        kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n_lang").alias("lang_size")), "lang", "left").na.fill(
        0, ["terms", "lang_size"]).withColumn("blocks", F.expr(f"greatest(1, (terms + {BLOCK} - 1) div {BLOCK})"))
    langs = stored(langs, "languages")
    # A term's id is its place in a block; blocks are dealt by hash and so are about equally long.
    place = F.row_number().over(Window.partitionBy("lang", "block").orderBy("term"))
    ids = kept.join(langs, "lang").withColumn("block", F.expr("pmod(xxhash64(term), blocks)")).select(
        "lang", "term", "block", place.alias("id"), _share(F.col("n_lang"), F.col("lang_size"), F.col("terms")).alias("usual"))
    used = stored(counts.drop("docs").join(ids, ["lang", "term"]), "used-terms")
    groups = stored(docs.select("lang", "source").distinct().join(
        used.groupBy("lang", "source").agg(F.sum("n").alias("source_size")), ["lang", "source"], "left").na.fill(
        0, ["source_size"]).join(langs, "lang"), "sources")
    shares = used.join(groups, ["lang", "source"]).withColumn(
        "share", _share(F.col("n"), F.col("source_size"), F.col("terms")))

    arrays = shares.groupBy("lang", "source", "block").agg(F.array_sort(F.collect_list(F.struct("id", "share"))).alias("all"))
    blocks = langs.select("lang", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block")).join(
        ids.groupBy("lang", "block").agg(F.count("*").alias("size")), ["lang", "block"], "left").na.fill(0, ["size"])
    tasks = stored(
        groups.join(blocks, "lang").join(arrays, ["lang", "source", "block"], "left").select(
            "lang", "block", "size", "source", _share(F.lit(0), F.col("source_size"), F.col("terms")).alias("rest"),
            *[F.coalesce(F.col(f"all.{c}"), F.array()).cast("array<int>").alias(f"{c}s") for c in ("id", "share")]),
        "source-arrays")
    others = tasks.select("lang", "block", F.col("source").alias("other"), F.col("rest").alias("other_rest"),
                          F.col("ids").alias("other_ids"), F.col("shares").alias("other_shares"))
    priced = tasks.join(others, ["lang", "block"]).where("source < other").mapInPandas(
        _price_pairs, "lang string, source string, other string, value long").groupBy("lang", "source", "other").agg(
        F.sum("value").alias("value"))
    both_ways = F.explode(F.array(F.struct("source", F.col("other").alias("item")),
                                  F.struct(F.col("other").alias("source"), F.col("source").alias("item"))))
    pairs = priced.select("lang", both_ways.alias("way"), "value").select(
        "lang", "way.source", F.lit("pair").alias("part"), "way.item", "value")
    terms = shares.where("share > usual").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        (F.col("share") - F.col("usual")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top))


def source_divergence_report(spark: SparkSession, folder: str) -> DataFrame:
    """The audit over all documents of a corpus folder."""
    return audit_sources(table(spark, folder, "documents"))
