"""Groups of near-duplicate documents: an exact Jaccard join on word shingles.

Documents that could be alike are brought together by their rarest shared
shingles. There each is a point: its shingles are hashed to groups, and the
counts per group are its coordinates. Two documents share at most the sum of
the smaller coordinates, and a document shares at most as much with any point
in a box of an R-tree as with the box's upper corner. Only pairs that pass
that bound are compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.llm.columns import stored, table
from sitepulse.llm.hashing import VISIBLE, hash_texts, mixed, window_hashes
from sitepulse.operators.graph import connected_components

# Words in a shingle; documents link from four fifths of common shingles on.
SHINGLE = 5
# Coordinates of a point, and entries under one node of the tree.
GROUPS = 64
FANOUT = 16
# Documents compared in one task at most, per side.
TILE = 4000
# Tiles of a cluster that is compared as it is; a larger one is split up first.
FEW_TILES = 3
# Ids that may be broadcast.
SMALL_ROWS = 1_000_000


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Distinct shingle hashes in order; a shorter text is one shingle, an empty one has none."""
    if 0 < len(words) < SHINGLE:
        return mixed(window_hashes(words, len(words)) + np.uint64(len(words)))
    return np.unique(window_hashes(words, SHINGLE))


def alike(common, a, b):
    """Whether sets of sizes a and b with ``common`` members reach a similarity of 0.8."""
    return 100 * common >= 80 * (a + b - common)


def common_at_least(n):
    """What two linked documents surely share of shingles, for the smaller one of n: a fifth."""
    return np.maximum(1, n // 5)


class CountTree:
    """An R-tree over points of shingle counts, packed by size and coordinates."""

    def __init__(self, sets: list[np.ndarray]):
        self.points = np.stack([np.bincount((s % np.uint64(GROUPS)).astype(int), minlength=GROUPS) for s in sets])
        self.sizes = np.array([len(s) for s in sets])
        self.order = np.lexsort((*self.points.T[::8], self.sizes))
        corners, least = self.points[self.order], self.sizes[self.order]
        self.levels = [(corners, least)]
        while len(corners) > FANOUT:
            at = np.arange(0, len(corners), FANOUT)
            corners, least = np.maximum.reduceat(corners, at), np.minimum.reduceat(least, at)
            self.levels.append((corners, least))

    def near(self, point: np.ndarray, size: int) -> np.ndarray:
        """Numbers of the entries whose bound allows a link with the given point."""
        nodes = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            corners, least = self.levels[depth]
            bound = np.minimum(corners[nodes], point).sum(axis=1)
            nodes = nodes[9 * bound >= 4 * (size + least[nodes])]
            if depth:
                nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                nodes = nodes[nodes < len(self.levels[depth - 1][0])]
        return self.order[nodes]


def link(left: list[np.ndarray], right: list[np.ndarray] | None) -> np.ndarray:
    """The group of each entry, by links within ``left`` or between ``left`` and ``right``.

    Pairs already joined through others are not compared again, so a group of
    copies costs about one comparison for each.
    """
    entries = left if right is None else left + right
    tree, sizes = CountTree(left), np.array([len(e) for e in entries])
    known, numbered = np.unique(np.concatenate(entries), return_inverse=True)
    ids = np.split(numbered, np.cumsum(sizes)[:-1])
    group, marked = np.arange(len(entries)), np.zeros(len(known), np.int64)
    for q in range(len(left)) if right is None else range(len(left), len(entries)):
        point = np.bincount((entries[q] % np.uint64(GROUPS)).astype(int), minlength=GROUPS)
        near = tree.near(point, sizes[q])
        near = near[group[near] != group[q]]
        marked[ids[q]] = 1
        # Among copies the first comparisons settle most; otherwise many are made at once.
        batch = 4
        while len(near):
            some, near = near[:batch], near[batch:]
            starts = np.cumsum(sizes[some]) - sizes[some]
            common = np.add.reduceat(marked[np.concatenate([ids[i] for i in some])], starts)
            for other in some[alike(common, sizes[q], sizes[some])]:
                if group[other] != group[q]:
                    group[group == group[other]] = group[q]
            near = near[group[near] != group[q]]
            batch *= 2
        marked[ids[q]] = 0
    return group


def _sets(docs: DataFrame, whole: bool = False) -> DataFrame:
    """Per document a hash of its text, the size of its shingle set, a 64-bit key of the set, and its first shingles.

    Linked documents share at least ``common_at_least`` of those shingles. With
    ``whole`` these are all shingles of the set.
    """
    def made(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            rows = []
            for words in hash_texts(list(f["text"]), VISIBLE):
                s = shingle_set(words)
                n = len(s)
                key = int(mixed(np.bitwise_xor.reduce(mixed(s)) + s.sum(keepdims=True))[0].astype(np.int64)) if n else 0
                first = s if whole or not n else s[:n - -(-4 * n // 5) + common_at_least(n)]
                rows.append((n, key, first.view(np.int64)))
            out = pd.DataFrame(rows, columns=["n", "node", "first"])
            # Masked as integers: a missing key among them would turn all into floats, which round.
            out["node"] = out["node"].astype("Int64").mask(out["n"] == 0)
            out.insert(0, "doc_id", f["doc_id"].to_numpy())
            out.insert(1, "text_hash", f["text_hash"].to_numpy())
            yield out

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInPandas(
        made, f"doc_id {kind}, text_hash long, n long, node long, first array<long>")


def _small(rows: DataFrame) -> DataFrame:
    """``rows``, broadcast to joins unless they are many."""
    return F.broadcast(rows) if rows.count() <= SMALL_ROWS else rows


def _one_text(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``members`` with the ``text`` of each, found by its least ``doc_id`` and the text's hash.

    Texts without an id are told apart by their hash alone, so their copies go first.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("hash"), "text")
    texts = texts.where("doc_id is not null").union(texts.where("doc_id is null").dropDuplicates(["hash"]))
    return texts.join(members, F.col("doc_id").eqNullSafe(F.col("least")) & (F.col("hash") == F.col("text_hash")))


def _nodes(docs: DataFrame, by_node: DataFrame) -> DataFrame:
    """``node``, ``n`` and ``first`` of each different set; only sets that several documents have are shuffled.

    Shingles are made from the texts once more, which takes less than to store them.
    """
    repeated = by_node.where("docs > 1")
    single = _sets(docs).where("node is not null").join(_small(repeated.select("node")), "node", "left_anti")
    copied = _sets(_one_text(docs, _small(repeated.select("least", "text_hash")))).dropDuplicates(["node"])
    return single.select("node", "n", "first").unionByName(copied.select("node", "n", "first"))


def _candidates(nodes: DataFrame, surely: Column | None = None) -> DataFrame:
    """``node`` and ``shingle`` such that linked nodes have a shingle in common.

    ``surely`` is how many shingles of ``first`` a node shares at least with
    any that it is linked to; one unless given.

    Shingles of a single document cannot link it. Of the others each document
    gives its rarest, as many as are needed for one to be among those shared,
    so passages found in many documents bring few together.
    """
    rows = nodes.select("node", "n", F.explode("first").alias("shingle"))
    # Counted where they lie, shingles are shuffled once.
    held = rows.withColumn("docs", F.count("*").over(Window.partitionBy("shingle"))).where("docs > 1")
    shared = held.groupBy("node", "n").agg(
        F.sort_array(F.collect_list(F.struct("docs", "shingle"))).alias("shared"))
    surely = F.lit(1) if surely is None else surely.cast("int")
    return shared.where(F.size("shared") >= surely).select("node", F.explode(F.slice(
        "shared", F.lit(1), F.size("shared") - surely + 1)).alias("s")).select("node", F.col("s.shingle").alias("shingle"))


def _clusters(candidates: DataFrame) -> DataFrame:
    """``node`` and ``cluster``: nodes that share shingles, directly or through others."""
    hubs = candidates.groupBy("shingle").agg(F.min("node").alias("hub"), F.count("*").alias("nodes")).where("nodes > 1")
    edges = candidates.join(hubs, "shingle").where("node != hub").select(
        F.lit(0).alias("site"), F.col("node").alias("src"), F.col("hub").alias("dst")).distinct()
    return connected_components(edges).select("node", F.col("component").alias("cluster"))


def _members(clusters: DataFrame, by_node: DataFrame) -> DataFrame:
    """The nodes of each cluster dealt out to tiles, with what finds a text of each."""
    sized = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    return clusters.join(sized, "cluster").join(by_node, "node").select(
        "cluster", "tiles", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int").alias("tile"), "node", "least", "text_hash")


def _split(docs: DataFrame, members: DataFrame, by_node: DataFrame) -> DataFrame:
    """``members`` with clusters of many tiles split up by all shingles of their nodes.

    Passages that many texts quote chain unlike documents into clusters that
    grow with the corpus, and every tile of a cluster meets every other. But a
    linked document has four fifths of all its shingles in common with another.
    """
    large = members.where(F.col("tiles") > FEW_TILES).select("least", "text_hash")
    if not large.limit(1).count():
        return members
    nodes = _sets(_one_text(docs, _small(large)), whole=True).dropDuplicates(["node"])
    parts = _clusters(stored(_candidates(nodes, F.ceil(F.col("n") * 4 / 5)), "shared-shingles"))
    return stored(members.where(F.col("tiles") <= FEW_TILES).unionByName(_members(parts, by_node)), "shingle-members")


def _links(members: DataFrame) -> DataFrame:
    """Links that join up the alike nodes of each cluster, from ``cluster``, ``tiles``, ``tile``, ``node`` and ``text``.

    A cluster of several tiles is compared tile by tile, each pair of tiles in
    a task of its own. There every node is linked to the least node of its
    group, so groups found in one task need no further search.
    """
    def compared(frame: pd.DataFrame) -> pd.DataFrame:
        sets = [shingle_set(w) for w in hash_texts(list(frame["text"]), VISIBLE)]
        nodes, own = frame["node"].to_numpy(), (frame["tile"] == frame["low"]).to_numpy()
        low, high = np.flatnonzero(own), np.flatnonzero(~own)
        if not len(low) or (frame["low"] != frame["high"]).any() and not len(high):
            return pd.DataFrame({"src": nodes[:0], "dst": nodes[:0]})
        group = link([sets[i] for i in low], [sets[i] for i in high] if len(high) else None)
        found = pd.DataFrame({"src": nodes[np.r_[low, high]]})
        found["dst"] = found.groupby(group)["src"].transform("min")
        return found[found["src"] != found["dst"]]

    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")
    pairs = members.select("*", other).select(
        "cluster", "node", "text", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
    return pairs.groupBy("cluster", "low", "high").applyInPandas(compared, "src long, dst long")


def group_similar(docs: DataFrame) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Words lie between ASCII white space, A-Z in lower case; a document is the
    set of its runs of five words, or all its words if fewer. Documents link at
    a Jaccard similarity of 0.8, and groups follow links. Returns per row
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` of
    its group.

    Documents without words (null texts included) link with nothing. Repeated
    rows link with each other. ``doc_id`` must be comparable; a null one never
    names a group unless all of its group are null. Other columns play no part;
    an empty table gives no rows. Sets are told apart by 64-bit hashes.
    """
    sets = stored(_sets(docs).drop("first"), "shingles")
    by_node = stored(sets.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("least"), F.count("*").alias("docs"),
        F.coalesce(F.min_by("text_hash", "doc_id"), F.min("text_hash")).alias("text_hash")), "shingle-nodes")
    # The smaller of two linked documents has at least four fifths of the other's shingles.
    surely = F.greatest(F.lit(1), F.floor(F.ceil(F.col("n") * 4 / 5) / 5))
    candidates = stored(_candidates(_nodes(docs, by_node), surely), "shared-shingles")
    clusters = stored(_clusters(candidates), "shingle-clusters")
    members = _split(docs, stored(_members(clusters, by_node), "shingle-members"), by_node)
    edges = stored(_links(_one_text(docs, _small(members))), "document-links")
    joined = connected_components(edges.select(F.lit(0).alias("site"), "src", "dst"))
    grouped = by_node.join(joined.select("node", "component"), "node", "left").where(
        "docs > 1 or component is not null").select("node", F.coalesce("component", "node").alias("root"), "least")
    roots = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    named = stored(grouped.join(roots, "root").select("node", "component_id"), "document-groups")
    return sets.select("doc_id", "n", "node").join(named, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near-duplicates."""
    return group_similar(table(spark, folder, "documents"))
