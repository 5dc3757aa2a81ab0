"""Joins of posts to their owning users.

Both sides are keyed on ``(site, id)``; users of one dump are distinct on
that key, so the inner join never multiplies posts. No broadcast hint is
given: AQE switches to a broadcast only when the measured users side is
below ``spark.sql.autoBroadcastJoinThreshold``, and otherwise keeps the
sort-merge join, whose skew handling splits hot partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.time import window_cutoff
from sitepulse.operators.posts import after
from sitepulse.sources import tables

JOINED_COLUMNS = ["site", "id", "creation_date", "comment_count", "owner_user_id", "display_name"]


def _posts_with_users(posts: DataFrame, users: DataFrame, d, start=None) -> DataFrame:
    rows = tables.in_dump(posts, d).where(F.col("owner_user_id").isNotNull())
    if start is not None:
        rows = after(rows, start)
    p = tables.distinct_rows(rows, ["site", "id"], ["owner_user_id", "creation_date", "comment_count"])
    # Keyed on the dump date as well, users are shuffled anew for the join,
    # which lets Spark split the posts of an owner who has very many.
    u = tables.distinct_rows(tables.in_dump(users, d), ["site", "id", "dump_date"], ["display_name"])
    u = u.select("site", F.col("id").alias("owner_user_id"), "display_name")
    return p.join(u, ["site", "owner_user_id"], "inner").select(*JOINED_COLUMNS)


def posts_with_users(posts: DataFrame, users: DataFrame, dump=None) -> DataFrame:
    """Posts of a dump with their owner's display name; ownerless and orphaned posts drop out."""
    return _posts_with_users(posts, users, tables.dump_value(dump, posts))


def recent_posts_with_users(posts: DataFrame, users: DataFrame, dump=None, as_of=None,
                            days: int = 120, cutoff: str = "exact") -> DataFrame:
    """Recent posts joined to their owners: the time filter first, then the join."""
    d = tables.dump_value(dump, posts)
    start = window_cutoff(tables.as_of_value(as_of, d), days, cutoff)
    return _posts_with_users(posts, users, d, start)


# Reference SQL (DuckDB dialect), newest dump, as_of at the end of the dump
# date, 120 days, exact cutoff.
POSTS_WITH_USERS_SQL = """
WITH d AS (SELECT max(dump_date) AS dump FROM posts),
p AS (SELECT DISTINCT site, id, creation_date, comment_count, owner_user_id FROM posts
      WHERE dump_date = (SELECT dump FROM d)),
u AS (SELECT DISTINCT site, id, display_name FROM users WHERE dump_date = (SELECT dump FROM d))
SELECT p.site, p.id, p.creation_date, p.comment_count, p.owner_user_id, u.display_name
FROM p JOIN u ON u.site = p.site AND u.id = p.owner_user_id
"""

RECENT_POSTS_WITH_USERS_SQL = POSTS_WITH_USERS_SQL + """
WHERE p.creation_date > (SELECT CAST(dump + 1 AS TIMESTAMP) - INTERVAL 120 DAY FROM d)
"""
