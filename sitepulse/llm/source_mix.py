"""Mixing of sources to target weights by a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end as one stream of
words, which is cut into short blocks of equal length. Slot k of the schedule
takes the fractional part of k times the golden ratio and maps it through the
sources' cumulative shares of all slots to a source; its rank among that
source's slots says which block it reads. Any stretch of the schedule thereby
holds the sources close to their weights, without random numbers, and reruns
agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.llm.columns import count_words, stored, table

# The fractional part of the golden ratio, in units of 2^-64: the step between
# slots. Products wrap around, so the fraction stays exact in long schedules.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
# A source's documents are put in order in runs of about this many rows.
RUN = 50_000
# Slots that are ranked at once.
SPAN = 1 << 16
# Words in a block. Small sources have shorter ones, so that this many make up
# the source and its target.
BLOCK = 256
LEAST_BLOCKS = 1024


def source_targets(sizes: list[int], weights: list[float], max_repeats: int = 3) -> list[float]:
    """Words to take of each source, by weight, adding up to all there are.

    No target exceeds ``max_repeats`` times its source's size; what is cut off
    is shared out again by weight until none does.
    """
    targets: dict[int, float] = {}
    while True:
        open_ = [i for i in range(len(sizes)) if i not in targets]
        rest, weight = sum(sizes) - sum(targets.values()), sum(weights[i] for i in open_)
        over = [i for i in open_ if rest * weights[i] > max_repeats * sizes[i] * weight]
        if not over:
            targets |= {i: rest * weights[i] / weight for i in open_}
            return [targets[i] for i in range(len(sizes))]
        targets |= {i: float(max_repeats * sizes[i]) for i in over}


def _laid_out(sizes: DataFrame, n_rows: int) -> DataFrame:
    """Adds ``begin``, each document's place in its source's shuffled stream of words.

    Running sums over the runs join them up, so no task orders a whole source.
    """
    key = F.xxhash64(F.lit(17), F.col("doc_id"), F.when(F.col("doc_id").isNull(), F.col("text_hash")))
    placed = sizes.withColumn("run", F.pmod(key, F.lit(max(1, n_rows // RUN))))
    runs = placed.groupBy("source_no", "run").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source_no").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("source_no", "run", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    order = Window.partitionBy("source_no", "run").orderBy(key, "doc_id", "size", "text_hash")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    return (
        placed.withColumns({"rank": F.row_number().over(order),
                            "offset": F.coalesce(F.sum("size").over(before), F.lit(0))})
        .join(starts, ["source_no", "run"])
        .withColumn("begin", F.col("start") + F.col("offset")).drop("start", "offset"))


def sources_of(slots: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The number of the source that each slot reads, by the upper bounds of the sources' shares."""
    return np.searchsorted(high, slots.astype(np.uint64) * GOLDEN * 2.0**-64, side="right")


def count_slots(spark: SparkSession, high: list[float], n_slots: int) -> DataFrame:
    """How many ``slots`` each ``source_no`` has in each ``span`` of the schedule."""
    bounds, length = np.array(high), SPAN

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for span in f["id"]:
                slots = np.arange(span * length, min((span + 1) * length, n_slots))
                numbers, counts = np.unique(sources_of(slots, bounds), return_counts=True)
                yield pd.DataFrame({"span": span, "source_no": numbers, "slots": counts})

    return spark.range(-(-n_slots // length)).mapInPandas(counted, "span long, source_no int, slots long")


def schedule(counts: DataFrame, high: list[float], n_slots: int) -> DataFrame:
    """Every ``slot`` with its ``source_no`` and its ``rank`` among that source's slots, from 0.

    ``counts`` is the result of :func:`count_slots` for the same schedule. Its
    running sums join up the spans, so each span is ranked by itself.
    """
    bounds, length = np.array(high), SPAN
    earlier = Window.partitionBy("source_no").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = counts.withColumn("before", F.coalesce(F.sum("slots").over(earlier), F.lit(0))).groupBy("span").agg(
        F.sort_array(F.collect_list(F.struct("source_no", "before"))).alias("s")).select("span", "s.before")

    def ranked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for span, before in zip(f["span"], f["before"]):
                slots = np.arange(span * length, min((span + 1) * length, n_slots))
                numbers = sources_of(slots, bounds)
                order = np.argsort(numbers, kind="stable")
                _, first, n = np.unique(numbers[order], return_index=True, return_counts=True)
                yield pd.DataFrame({"slot": slots[order], "source_no": numbers[order],
                                    "rank": np.arange(len(slots)) + np.repeat(np.asarray(before) - first, n)})

    return spans.mapInPandas(ranked, "slot long, source_no int, rank long")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), max_repeats: int = 3) -> DataFrame:
    """How much of each document a mix of the sources takes.

    ``weights`` go to the sources in turn, by the code-point order of their
    names, null last. The mix is as long as the corpus; its targets are those
    of :func:`source_targets`. Blocks keep their length at any corpus size, so
    the schedule grows with the corpus, and a source of any size comes within
    a few of its own blocks of its target.

    Returns one row per input row: ``doc_id``, ``text_hash`` (xxhash64 of the
    text, for rows without an id of their own), ``source``, ``size`` (words),
    ``source_size``, ``target`` (of its source), ``taken`` (words the mix
    reads, repeats counted, at most ``max_repeats`` times the size) and
    ``first_slot`` (where in the schedule it first appears; null if nowhere).
    Null and blank texts have size 0 and are never taken. Repeated rows count
    as documents of their own. An empty table gives an empty result. One row
    per source passes through the driver; other columns play no part.
    """
    spark = docs.sparkSession
    sizes = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("source").cast("string").alias("source"),
                               count_words(F.col("text")).alias("size")), "mix-sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect()
    totals.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode("utf-8")))
    words = sum(r["size"] for r in totals)
    targets = source_targets([r["size"] for r in totals], [
        weights[i % len(weights)] for i in range(len(totals))], max_repeats) if words else [0.0] * len(totals)
    lengths = [max(1, min(BLOCK, int(min(r["size"], t)) // LEAST_BLOCKS)) for r, t in zip(totals, targets)]
    blocks = [-(-r["size"] // length) for r, length in zip(totals, lengths)]
    shares = np.cumsum([t * n / max(r["size"], 1) for r, t, n in zip(totals, targets, blocks)])
    n_slots = round(float(shares[-1])) if words else 0
    high = [*(shares[:-1] / max(n_slots, 1)).tolist(), 2.0]
    counts = stored(count_slots(spark, high, n_slots), "mix-slots")
    slots = {r["source_no"]: r["n"] for r in counts.groupBy("source_no").agg(F.sum("slots").alias("n")).collect()}
    sources = spark.createDataFrame(
        [(i, r["source"], r["size"], t, length, n, min(slots.get(i, 0), max_repeats * n))
         for i, (r, t, length, n) in enumerate(zip(totals, targets, lengths, blocks))],
        "source_no int, source string, source_size long, target double, length long, blocks long, reads long")
    numbered = sizes.join(F.broadcast(sources), sizes["source"].eqNullSafe(sources["source"])).select(
        "doc_id", "text_hash", "source_no", "size")
    laid = _laid_out(numbered, sum(r["docs"] for r in totals)).join(F.broadcast(sources), "source_no")
    # Blocks are read in turn: all of them some times over, then the first ones once more.
    again = F.expr("reads % greatest(blocks, 1) * length") - F.col("begin")
    taken = F.expr("reads div greatest(blocks, 1)") * F.col("size") + F.greatest(F.lit(0), F.least("size", again))
    # A document first appears where its first block does. Those without words have none of their own.
    block = F.when(F.col("size") > 0, F.expr("begin div length")).otherwise(-F.col("rank"))
    first = schedule(counts, high, n_slots).select(
        "source_no", F.col("rank").alias("block"), F.col("slot").alias("first_slot"))
    first = first.join(F.broadcast(sources.select("source_no", "blocks")), "source_no").where("block < blocks")
    return laid.withColumns({"taken": taken.cast("long"), "block": block}).drop("blocks").join(
        first, ["source_no", "block"], "left").select(
        "doc_id", "text_hash", "source", "size", "source_size", "target", "taken", "first_slot")


def source_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes."""
    return mix_sources(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "first_slot")
