"""The tree of openings that conversations share, and what storing each opening once would save.

Every distinct sequence of first turns is a node. The tree is walked as an
Euler tour: each node has an arc that enters it and one that leaves it, and
each arc knows the next. List ranking finds the arcs' places in the tour, and
totals over a node's subtree are differences of running totals between its two
arcs. No step follows the tree level by level, so its depth doesn't matter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.columns import stored
from sitepulse.operators.scans import running_totals


def prefixes(turns: DataFrame) -> DataFrame:
    """For each turn, a 128-bit digest (``a``, ``b``) of its conversation up to there.

    ``above_a`` and ``above_b`` are that of the turns before it, 0 if there are
    none; ``depth`` counts turns and ``chars`` the characters of the text.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    marks = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), text, role).alias("b"), F.char_length(text).cast("long").alias("chars"), F.lit(1).alias("depth"))
    placed = running_totals(marks, "conv_id", ["turn", "a", "b"], add=["depth"])
    own = placed.select("conv_id", "depth", "chars", F.xxhash64("depth", "a", "b").alias("own_a"),
                        F.xxhash64("b", "depth", "a").alias("own_b"))
    upto = running_totals(own.withColumns({"a": F.col("own_a"), "b": F.col("own_b")}), "conv_id", ["depth"], xor=["a", "b"])
    return upto.withColumns({f"above_{c}": F.col(c).bitwiseXOR(F.col(f"own_{c}")) for c in "ab"}).drop("own_a", "own_b")


def join_stretches(arcs: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of some arcs, the place of the last one reached without leaving them, and the steps to it.

    ``arcs`` is sorted, ``after`` holds each one's next arc, and -1 at the end.
    """
    at = np.minimum(np.searchsorted(arcs, after), len(arcs) - 1)
    inside = arcs[at] == after
    end, steps = np.where(inside, at, np.arange(len(arcs))), inside.astype(np.int64)
    while (end[end] != end).any():
        steps, end = steps + steps[end], end[end]
    return end, steps


def _stretches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parts = [(f["arc"].to_numpy(np.int64), f["after"].to_numpy(np.int64)) for f in frames]
    if not parts:
        return
    arcs, after = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(arcs)
    arcs, after = arcs[order], after[order]
    end, steps = join_stretches(arcs, after)
    yield pd.DataFrame({"arc": arcs, "end": arcs[end], "steps": steps, "after": after})


def list_ranks(arcs: DataFrame) -> DataFrame:
    """``arc`` and ``left``, the number of arcs that follow it, for a list of ``arc`` and ``after``.

    ``after`` is the next arc, -1 at the end. Tasks first join up the stretches
    of the list that they hold, which ``near`` keeps together; the ends of
    stretches then find their ranks by pointer jumping, with twice as long
    jumps in each round.
    """
    runs = stored(arcs.repartitionByRange("near", "arc").select("arc", "after").mapInPandas(
        _stretches, "arc long, end long, steps long, after long"), "tour-stretches")
    landing = runs.select(F.col("arc").alias("after"), F.col("end").alias("to"), F.col("steps").alias("more"))
    links = stored(runs.where("arc = end").select("arc", "after").join(landing, "after", "left").select(
        "arc", "to", (F.coalesce(F.col("more") + 1, F.lit(0))).alias("left")), "tour-links")
    while not links.where("to is not null").isEmpty():
        ahead = links.select(F.col("arc").alias("to"), F.col("to").alias("next"), F.col("left").alias("more"))
        links = stored(links.join(ahead, "to", "left").select(
            "arc", F.col("next").alias("to"), (F.col("left") + F.coalesce("more", F.lit(0))).alias("left")), "tour-links")
    return runs.join(links.select(F.col("arc").alias("end"), "left"), "end").select(
        "arc", (F.col("steps") + F.col("left")).alias("left"))


def _digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One digest for each run of rows that share ``a`` and ``b``; holds no run as a whole."""
    key, state = None, None
    for f in frames:
        done = []
        keys = f[["a", "b"]].to_numpy(np.int64)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for low, high in zip([0, *cuts], [*cuts, len(f)]):
            ids = ",".join(map(str, f["conv_id"].iloc[low:high])).encode()
            if key == (now := tuple(keys[low])):
                state.update(b"," + ids)
                continue
            if key:
                done.append((*key, state.hexdigest()))
            key, state = now, hashlib.sha256(ids)
        yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
    if key:
        yield pd.DataFrame([(*key, state.hexdigest())], columns=["a", "b", "ends_sha256"])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns``, from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``;
    ``conversations`` may name further ids, those of conversations without any
    turn. An opening is known by ``conv_id``, the smallest id of those that
    begin with it, and ``depth``, its number of turns. ``parent_conv_id`` is
    the ``conv_id`` of the opening that is one turn shorter. ``n_convs`` counts
    the conversations that begin with it, ``n_children`` the openings that are
    one turn longer and ``n_leaves`` those below it, itself included, that no
    other continues. ``saved_tokens`` adds up, from here down, the characters
    of each last turn for every conversation but one: what a cache that holds
    each opening once needn't repeat. ``ends_sha256`` is a digest of the ids of
    the conversations that end here.

    Turns go by ``turn``, nulls first; those that share a number follow each
    other in an order fixed by their content, and repeated rows are turns of
    their own. Null roles and texts count as empty, rows without a ``conv_id``
    are left out, and other columns play no part. Without conversations there
    are no rows.
    """
    steps = stored(prefixes(turns), "prefixes")
    ids = steps.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null"))
    last = ids.distinct().join(
        steps.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("end")), "conv_id", "left").select(
        "conv_id", *[F.coalesce(f"end.{c}", F.lit(0)).cast("long").alias(c) for c in "ab"])
    last = stored(last, "endings")
    root = last.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *[F.lit(0).cast("long").alias(c) for c in ("a", "b", "depth")], "conv_id", "n_convs",
        *[F.lit(None).cast("long").alias(c) for c in ("above_a", "above_b")], F.lit(0).cast("long").alias("chars"))
    nodes = root.unionByName(steps.groupBy("a", "b").agg(
        F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *[F.min(c).alias(c) for c in ("above_a", "above_b", "chars")]))
    # Children of one node are numbered in a row.
    nodes = running_totals(nodes.withColumn("node", F.lit(1)), None, ["above_a", "above_b", "conv_id"], add=["node"])
    below = nodes.groupBy(F.col("above_a").alias("a"), F.col("above_b").alias("b")).agg(
        F.min("node").alias("first"), F.max("node").alias("last"), F.count("*").alias("n_children"))
    nodes = stored(nodes.join(below, ["a", "b"], "left").na.fill(0, ["n_children"]).withColumn(
        "saved", (F.col("n_convs") - 1) * F.col("chars")), "nodes")

    above = nodes.select(F.col("a").alias("above_a"), F.col("b").alias("above_b"), F.col("node").alias("parent"),
                         F.col("conv_id").alias("parent_conv_id"), F.col("last").alias("last_sibling"))
    nodes = stored(nodes.join(above, ["above_a", "above_b"], "left"), "linked-nodes")
    # Arc 2n enters node n, and arc 2n + 1 leaves it.
    leave = F.expr("case when parent is null then -1 when node = last_sibling then 2 * parent + 1 else 2 * node + 2 end")
    enter = F.expr("case when n_children = 0 then 2 * node + 1 else 2 * first end")
    arcs = nodes.select(F.col("conv_id").alias("near"), F.explode(F.array(
        F.struct((2 * F.col("node")).alias("arc"), enter.alias("after")),
        F.struct((2 * F.col("node") + 1).alias("arc"), leave.alias("after")))).alias("x")).select("near", "x.*")
    entered = nodes.select((2 * F.col("node")).alias("arc"), (F.col("n_children") == 0).cast("long").alias("leaves"), "saved")
    tour = list_ranks(arcs).join(entered, "arc", "left").na.fill(0).withColumn("place", -F.col("left")).drop("left")
    totals = running_totals(tour, None, ["place"], add=["leaves", "saved"]).groupBy(
        F.expr("arc div 2").alias("node")).agg(*[(F.max(c) - F.min(c)).alias(f"{c}_below") for c in ("leaves", "saved")])
    digests = last.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInPandas(
        _digests, "a long, b long, ends_sha256 string")
    return nodes.join(totals, "node").join(digests, ["a", "b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        (F.col("leaves_below") + (F.col("n_children") == 0).cast("long")).alias("n_leaves"),
        (F.col("saved_below") + F.col("saved")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
