"""Approximate aggregates for dashboards over whole histories.

Both use Spark's mergeable sketches: HyperLogLog for distinct counts and
the Greenwald-Khanna summary behind ``percentile_approx``. Each task builds
a sketch for its rows and only the sketches are shuffled, so memory per
group is fixed however large the group grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.time import month_start
from sitepulse.sources import tables


def approx_distinct_commenters(comments: DataFrame, precision: int = 14) -> DataFrame:
    """Estimated distinct commenters and exact comment rows per site and month.

    A sketch of 2^14 buckets counts small groups exactly and has a standard
    error of 0.8% on large ones; repeated rows do not change it.
    """
    c = comments.where(F.col("user_id").isNotNull())
    return c.groupBy("site", month_start("creation_date").alias("month")).agg(
        F.count(F.lit(1)).alias("comments"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", precision)).cast("double").alias("commenters_est"))


def approx_score_quantiles(posts: DataFrame, dump=None, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of score per site and post type.

    ``accuracy`` 10,000 bounds the rank error by n / 10,000, well inside 1%.
    """
    d = tables.dump_value(dump, posts)
    typed = tables.in_dump(posts, d).where(F.col("post_type_id").isin(1, 2))
    p = tables.distinct_rows(typed, ["site", "id"], ["post_type_id", "score"])
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    g = p.groupBy("site", "post_type_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select("site", "post_type_id", "n",
                    F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"),
                    F.col("q")[2].cast("int").alias("p99"))
