"""Data-quality checks and reconciliations run before a dump is loaded.

Large sides are reduced to one row per join key before every anti-join
(posts per owner, comments per post), so an owner of a tenth of all posts
or a heavily commented post arrives at the join as a single row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.sources import tables
from sitepulse.session import cut_lineage

CHECKS = ("posts_without_owner", "posts_unknown_owner", "answers_unknown_question",
          "comments_unknown_post", "comments_before_post", "votes_unknown_post",
          "future_posts", "repeated_post_rows", "repeated_user_rows")


class IntegrityError(RuntimeError):
    """A configured integrity check exceeded its limit."""


def _per_site(df: DataFrame, check: str, count_col: str | None = None) -> DataFrame:
    agg = F.sum(count_col) if count_col else F.count(F.lit(1))
    return df.groupBy("site").agg(agg.cast("bigint").alias("violations")) \
        .select(F.lit(check).alias("check"), "site", "violations")


def integrity_report(users: DataFrame, posts: DataFrame, comments: DataFrame,
                     votes: DataFrame, dump=None) -> DataFrame:
    """Violations per (check, site); only checks with violations appear."""
    d = tables.dump_value(dump, posts)
    # One keyed aggregation per table yields both the distinct rows and the
    # number of copies of each, so repeats need no second shuffle.
    p = (tables.in_dump(posts, d).groupBy("site", "id").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.first(c).alias(c) for c in ("post_type_id", "parent_id", "owner_user_id", "creation_date")]))
    p = cut_lineage(p)
    u_keys = (tables.in_dump(users, d).groupBy("site", "id")
              .agg(F.count(F.lit(1)).alias("copies")))
    all_post_keys = posts.select("site", "id").distinct()
    c = tables.distinct_rows(comments, ["site", "id"], ["post_id", "creation_date"])

    without_owner = _per_site(p.where(F.col("owner_user_id").isNull()), "posts_without_owner")

    per_owner = (p.where(F.col("owner_user_id").isNotNull())
                 .groupBy("site", F.col("owner_user_id").alias("id")).agg(F.count(F.lit(1)).alias("n")))
    unknown_owner = _per_site(per_owner.join(u_keys.select("site", "id"), ["site", "id"], "left_anti"),
                              "posts_unknown_owner", "n")

    per_parent = (p.where(F.col("post_type_id") == 2)
                  .groupBy("site", F.col("parent_id").alias("id")).agg(F.count(F.lit(1)).alias("n")))
    unknown_question = _per_site(
        per_parent.join(p.select("site", "id"), ["site", "id"], "left_anti"),
        "answers_unknown_question", "n")

    per_post = c.groupBy("site", F.col("post_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    unknown_post = _per_site(per_post.join(all_post_keys, ["site", "id"], "left_anti"),
                             "comments_unknown_post", "n")

    post_times = p.select("site", F.col("id").alias("post_id"),
                          F.col("creation_date").alias("post_created"))
    before_post = _per_site(
        c.join(post_times, ["site", "post_id"]).where(F.col("creation_date") < F.col("post_created")),
        "comments_before_post")

    votes_per_post = votes.groupBy("site", F.col("post_id").alias("id")).agg(
        F.count(F.lit(1)).alias("n"))
    votes_unknown = _per_site(votes_per_post.join(all_post_keys, ["site", "id"], "left_anti"),
                              "votes_unknown_post", "n")

    future = _per_site(p.where(F.col("creation_date") >= tables.dump_end(d)), "future_posts")

    def repeats(per_key: DataFrame, check: str) -> DataFrame:
        extra = per_key.select("site", (F.col("copies") - 1).alias("n")).where(F.col("n") > 0)
        return _per_site(extra, check, "n")

    parts = [without_owner, unknown_owner, unknown_question, unknown_post, before_post,
             votes_unknown, future, repeats(p, "repeated_post_rows"),
             repeats(u_keys, "repeated_user_rows")]
    report = reduce(DataFrame.unionByName, parts)
    return report.where(F.col("violations") > 0)


def enforce_limits(report: DataFrame, limits: dict[str, int]) -> None:
    """Fail the load when any configured check exceeds its limit on any site.

    Only the (small) report is inspected: at most one row per check and site.
    """
    if not limits:
        return
    unknown = set(limits) - set(CHECKS)
    if unknown:
        raise ValueError(f"unknown checks: {sorted(unknown)}")
    cond = reduce(lambda a, b: a | b, [
        (F.col("check") == F.lit(k)) & (F.col("violations") > F.lit(v)) for k, v in limits.items()])
    bad = report.where(cond).orderBy("check", "site").collect()
    if bad:
        detail = ", ".join(f"{r['check']}@{r['site']}={r['violations']}" for r in bad)
        raise IntegrityError(f"integrity limits exceeded: {detail}")


def comment_count_reconciliation(posts: DataFrame, comments: DataFrame, dump=None) -> DataFrame:
    """Posts whose stored comment count is null or differs from their comment rows."""
    d = tables.dump_value(dump, posts)
    p = tables.distinct_rows(tables.in_dump(posts, d), ["site", "id"], ["comment_count"])
    c = (tables.distinct_rows(comments, ["site", "id"], ["post_id"])
         .groupBy("site", F.col("post_id").alias("id")).agg(F.count(F.lit(1)).alias("actual_comments")))
    out = p.join(c, ["site", "id"], "left").withColumn(
        "actual_comments", F.coalesce(F.col("actual_comments"), F.lit(0).cast("bigint")))
    bad = F.col("comment_count").isNull() | (F.col("comment_count") != F.col("actual_comments"))
    return out.where(bad).select("site", "id", "comment_count", "actual_comments")


def answer_count_reconciliation(posts: DataFrame, dump=None) -> DataFrame:
    """Questions whose stored answer count is null or differs from their answers."""
    d = tables.dump_value(dump, posts)
    p = tables.distinct_rows(tables.in_dump(posts, d), ["site", "id"],
                             ["post_type_id", "parent_id", "answer_count"])
    q = p.where(F.col("post_type_id") == 1)
    a = (p.where(F.col("post_type_id") == 2)
         .groupBy("site", F.col("parent_id").alias("id")).agg(F.count(F.lit(1)).alias("actual_answers")))
    out = q.join(a, ["site", "id"], "left").withColumn(
        "actual_answers", F.coalesce(F.col("actual_answers"), F.lit(0).cast("bigint")))
    bad = F.col("answer_count").isNull() | (F.col("answer_count") != F.col("actual_answers"))
    return out.where(bad).select("site", "id", "answer_count", "actual_answers")


NEWEST_DUMP = "WITH d AS (SELECT max(dump_date) AS dump FROM posts)"

# Reference SQL (DuckDB dialect), newest dump.
INTEGRITY_REPORT_SQL = NEWEST_DUMP + """,
p AS (SELECT DISTINCT site, id, post_type_id, parent_id, owner_user_id, creation_date FROM posts
      WHERE dump_date = (SELECT dump FROM d)),
u AS (SELECT DISTINCT site, id FROM users WHERE dump_date = (SELECT dump FROM d)),
ap AS (SELECT DISTINCT site, id FROM posts),
c AS (SELECT DISTINCT site, id, post_id, creation_date FROM comments),
r AS (
  SELECT 'posts_without_owner' AS "check", site, count(*) AS n FROM p WHERE owner_user_id IS NULL GROUP BY site
  UNION ALL
  SELECT 'posts_unknown_owner', site, count(*) FROM p WHERE owner_user_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM u WHERE u.site = p.site AND u.id = p.owner_user_id) GROUP BY site
  UNION ALL
  SELECT 'answers_unknown_question', site, count(*) FROM p a WHERE post_type_id = 2
    AND NOT EXISTS (SELECT 1 FROM p q WHERE q.site = a.site AND q.id = a.parent_id) GROUP BY site
  UNION ALL
  SELECT 'comments_unknown_post', site, count(*) FROM c
    WHERE NOT EXISTS (SELECT 1 FROM ap WHERE ap.site = c.site AND ap.id = c.post_id) GROUP BY site
  UNION ALL
  SELECT 'comments_before_post', c.site, count(*) FROM c JOIN p ON p.site = c.site AND p.id = c.post_id
    WHERE c.creation_date < p.creation_date GROUP BY c.site
  UNION ALL
  SELECT 'votes_unknown_post', site, count(*) FROM votes v
    WHERE NOT EXISTS (SELECT 1 FROM ap WHERE ap.site = v.site AND ap.id = v.post_id) GROUP BY site
  UNION ALL
  SELECT 'future_posts', site, count(*) FROM p
    WHERE creation_date >= CAST((SELECT dump FROM d) + 1 AS TIMESTAMP) GROUP BY site
  UNION ALL
  SELECT 'repeated_post_rows', site, count(*) - count(DISTINCT id) FROM posts
    WHERE dump_date = (SELECT dump FROM d) GROUP BY site
  UNION ALL
  SELECT 'repeated_user_rows', site, count(*) - count(DISTINCT id) FROM users
    WHERE dump_date = (SELECT dump FROM d) GROUP BY site)
SELECT "check", site, n FROM r WHERE n > 0
"""

COMMENT_COUNT_RECONCILIATION_SQL = NEWEST_DUMP + """,
p AS (SELECT DISTINCT site, id, comment_count FROM posts WHERE dump_date = (SELECT dump FROM d)),
c AS (SELECT site, post_id, count(DISTINCT id) AS n FROM comments GROUP BY 1, 2)
SELECT p.site, p.id, p.comment_count, coalesce(c.n, 0) FROM p
LEFT JOIN c ON c.site = p.site AND c.post_id = p.id
WHERE p.comment_count IS NULL OR p.comment_count <> coalesce(c.n, 0)
"""

ANSWER_COUNT_RECONCILIATION_SQL = NEWEST_DUMP + """,
p AS (SELECT DISTINCT site, id, post_type_id, parent_id, answer_count FROM posts
      WHERE dump_date = (SELECT dump FROM d)),
a AS (SELECT site, parent_id, count(*) AS n FROM p WHERE post_type_id = 2 GROUP BY 1, 2)
SELECT q.site, q.id, q.answer_count, coalesce(a.n, 0) FROM p q
LEFT JOIN a ON a.site = q.site AND a.parent_id = q.id
WHERE q.post_type_id = 1 AND (q.answer_count IS NULL OR q.answer_count <> coalesce(a.n, 0))
"""
