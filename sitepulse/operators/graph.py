"""Iterative graph algorithms on DataFrames: connected components and PageRank.

Graphs are edge tables keyed by ``site``; every iteration is a join of the
edges with the current node values followed by a hash aggregation (which
combines map-side, so a hub node's many edges never meet in one task before
being reduced). Every round is written to a table below the checkpoint root
and read back, which computes it once, cuts the plan, and lets a lost
executor recover from the last round instead of iteration zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.session import run_folder


# Rows in a file of a round's table, and files at least.
FILE_ROWS = 250_000
FEWEST_FILES = 8


class Rounds:
    """Each round of an iterative job written as a Parquet table and read back.

    Reading the round back cuts the plan (a round refers to the previous one
    several times, so an uncut plan grows exponentially) and computes the
    round exactly once. Rounds live in one folder below the checkpoint root;
    only the latest two are kept.
    """

    def __init__(self, spark, name: str):
        self.spark = spark
        self.folder = run_folder(spark, name)
        self.written: list[str] = []

    def save(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/round-{len(self.written):05d}"
        df.write.mode("overwrite").parquet(path)
        self.written.append(path)
        if len(self.written) > 2:
            self._remove(self.written[-3])
        return self.spark.read.parquet(path)

    def _remove(self, path: str) -> None:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the least node id of its component.

    ``edges`` holds undirected edges ``(site, src, dst)``. Each round takes
    the least label over each node's neighbours, then lets every node jump to
    the label that this one had itself, which halves long chains. Labels only
    ever fall, so the rounds end, however many a graph needs: when no label
    changes. The previous label travels with each row, so the change check is
    a count over the round's own written result. Returns
    ``(site, node, component)``.
    """
    rounds = Rounds(edges.sparkSession, "components")
    path = f"{rounds.folder}/edges"
    (edges.select("site", "src", "dst")
     .unionByName(edges.select("site", F.col("dst").alias("src"), F.col("src").alias("dst")))
     .distinct().write.parquet(path))
    both = edges.sparkSession.read.parquet(path)
    # Rounds of a small graph in few files: they are read sooner, and their
    # size tells Spark that they can be broadcast.
    files = max(FEWEST_FILES, both.count() // FILE_ROWS)
    # A node's least neighbour is its first label, so stars are settled at once.
    labels = rounds.save(both.groupBy("site", F.col("src").alias("node")).agg(
        F.least("node", F.min("dst")).alias("label")).coalesce(files))
    while True:
        nearest = (both.join(labels.select("site", F.col("node").alias("src"), "label"), ["site", "src"])
                   .groupBy("site", F.col("dst").alias("node")).agg(F.min("label").alias("near")))
        moved = (nearest.join(labels, ["site", "node"])
                 .select("site", "node", F.col("label").alias("old"), F.least("label", "near").alias("label")))
        # Most labels are the least of their component and lead no further; without
        # them this side stays small, and a giant component needn't meet in one task.
        parent = (labels.where(F.col("label") != F.col("node"))
                  .select("site", F.col("node").alias("label"), F.col("label").alias("grand")))
        jumped = rounds.save(moved.join(parent, ["site", "label"], "left")
                             .select("site", "node", "old",
                                     F.least("label", F.coalesce("grand", "label")).alias("label"))
                             .coalesce(files))
        changed = jumped.where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped.drop("old")
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-9, steps: int = 3) -> DataFrame:
    """Weighted PageRank per site over directed edges ``(site, src, dst, weight)``.

    rank = (1 - d) / n + d * (sum of in-neighbour rank x weight / out-weight
    + dangling mass / n), with n the site's node count; ranks sum to 1 per
    site. Dangling mass goes to all nodes alike, so it only scales the ranks:
    the rounds leave it out, and the ranks are scaled to their sum at the end.

    The graph is dealt out by source node once and stays there; a round sends
    only the shares of rank, to as many partitions. ``steps`` rounds are
    computed per written table (see ``Rounds``). The rounds end when the
    largest change of a rank, relative to the mean rank of its site, is below
    ``tol``. Large sites are thus as exact as small ones.
    """
    spark = edges.sparkSession
    rounds = Rounds(spark, "pagerank")
    edges.write.parquet(f"{rounds.folder}/edges")
    edges = spark.read.parquet(f"{rounds.folder}/edges")
    parts = max(FEWEST_FILES, edges.count() // FILE_ROWS)
    out_w = edges.groupBy("site", "src").agg(F.sum("weight").alias("out_w"))
    nodes = (edges.select("site", F.col("src").alias("node"))
             .unionByName(edges.select("site", F.col("dst").alias("node"))).distinct())
    n = nodes.groupBy("site").agg(F.count(F.lit(1)).alias("n"))
    nodes = nodes.join(n, "site")
    ranks = nodes.withColumn("rank", 1.0 / F.col("n"))
    # A node gives its neighbours shares of its rank; its row to itself brings the fixed part.
    shares = edges.join(out_w, ["site", "src"]).select(
        "site", F.col("src").alias("node"), "dst", (damping * F.col("weight") / F.col("out_w")).alias("share"))
    own = nodes.select("site", "node", F.col("node").alias("dst"), F.lit(0.0).alias("share"), "n")
    graph = (own.unionByName(shares, allowMissingColumns=True)
             .repartition(parts, "site", "node").sortWithinPartitions("site", "node").persist())

    def step(ranks: DataFrame) -> DataFrame:
        fixed = F.coalesce((1 - damping) / F.col("n"), F.lit(0.0))
        return (graph.join(ranks.select("site", "node", "rank"), ["site", "node"])
                .select("site", F.col("dst").alias("node"), "n", (fixed + F.col("rank") * F.col("share")).alias("part"),
                        F.when(F.col("n").isNotNull(), F.col("rank")).alias("old"))
                .repartition(parts, "site", "node")
                .groupBy("site", "node").agg(F.sum("part").alias("rank"), F.max("old").alias("old"), F.max("n").alias("n")))

    try:
        while True:
            for _ in range(steps):
                ranks = step(ranks)
            ranks = rounds.save(ranks)
            # Without dangling mass the sum of a site's ranks settles slowly. This scale of the old
            # ranks keeps their sum in a round; the new ones follow. Later rounds do without it:
            # each of them shrinks the changes by the damping factor, so they end for any graph.
            scale = (1 - damping) / (F.sum("old") - F.sum("rank") + (1 - damping)) if len(rounds.written) <= 10 else F.lit(1.0)
            totals = ranks.groupBy("site").agg(scale.alias("scale"), F.sum("old").alias("total"))
            ranks = ranks.join(F.broadcast(totals), "site").select(
                "site", "node", "n", (F.col("scale") * F.col("old")).alias("old"), (F.col("scale") * F.col("total")).alias("total"),
                (F.col("scale") * F.col("rank") + (1 - F.col("scale")) * (1 - damping) / F.col("n")).alias("rank"))
            change = ranks.agg(F.max(F.abs(F.col("rank") - F.col("old")) * F.col("n") / F.col("total"))).first()[0] or 0.0
            if change < tol:
                return ranks.select("site", "node", (F.col("rank") / F.col("total")).alias("rank"))
    finally:
        graph.unpersist()
