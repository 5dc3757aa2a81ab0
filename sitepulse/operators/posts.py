"""Row-level post operators: cleaning, ownership and time filters.

Every function takes the raw ``posts`` table, restricts it to one dump
(newest by default) and collapses exact repeats, so callers can compose
them freely; Catalyst prunes the columns a caller does not use. Repeats are
exact copies, so row filters run before the de-duplication, where they reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.text import strip_tags
from sitepulse.functions.time import window_cutoff
from sitepulse.sources import tables

POST_COLUMNS = ["site", "id", "post_type_id", "parent_id", "accepted_answer_id",
                "owner_user_id", "owner_display_name", "last_editor_user_id",
                "creation_date", "last_activity_date", "closed_date", "score",
                "view_count", "answer_count", "comment_count", "favorite_count",
                "title", "tags", "body", "content_license", "dump_date"]


def owned(df: DataFrame) -> DataFrame:
    """Posts with an owner; a display name alone does not make a post owned."""
    return df.where(F.col("owner_user_id").isNotNull())


def has_comments(df: DataFrame) -> DataFrame:
    """Posts whose comment count is above zero; a null count fails."""
    return df.where(F.col("comment_count") > 0)


def after(df: DataFrame, cutoff: Column) -> DataFrame:
    """Posts created strictly after ``cutoff``; no upper bound."""
    return df.where(F.col("creation_date") > cutoff)


def clean_posts(posts: DataFrame, dump=None) -> DataFrame:
    """Distinct owned posts of a dump with HTML tags removed from ``body``."""
    d = tables.dump_value(dump, posts)
    df = tables.distinct_rows(owned(tables.in_dump(posts, d)), ["site", "id"])
    return df.withColumn("body", strip_tags("body")).select(*POST_COLUMNS)


def drop_ownerless(posts: DataFrame, dump=None) -> DataFrame:
    """Distinct posts of a dump that have an owner, known to users or not."""
    d = tables.dump_value(dump, posts)
    df = tables.distinct_rows(owned(tables.in_dump(posts, d)), ["site", "id"],
                              ["owner_user_id", "creation_date"])
    return df.select("site", "id", "owner_user_id", "creation_date")


def commented_posts(posts: DataFrame, dump=None) -> DataFrame:
    """Distinct posts of a dump with comment_count > 0; the owner may be null."""
    d = tables.dump_value(dump, posts)
    df = tables.distinct_rows(has_comments(tables.in_dump(posts, d)), ["site", "id"],
                              ["owner_user_id", "creation_date", "comment_count"])
    return df.select("site", "id", "owner_user_id", "creation_date", "comment_count")


def recent_posts(posts: DataFrame, dump=None, as_of=None, days: int = 120,
                 cutoff: str = "exact") -> DataFrame:
    """Distinct posts of a dump created strictly after the window cutoff."""
    d = tables.dump_value(dump, posts)
    start = window_cutoff(tables.as_of_value(as_of, d), days, cutoff)
    df = tables.distinct_rows(after(tables.in_dump(posts, d), start), ["site", "id"],
                              ["owner_user_id", "creation_date"])
    return df.select("site", "id", "owner_user_id", "creation_date")


POST_FILTERS = ("all", "commented", "recent")


def posts_of_user(posts: DataFrame, site, user_id: int, dump=None,
                  filter: str = "all", as_of=None, days: int = 120,
                  cutoff: str = "exact") -> DataFrame:
    """Distinct posts of one user of one site, optionally commented or recent only."""
    if filter not in POST_FILTERS:
        raise ValueError(f"filter must be one of {POST_FILTERS}, not {filter!r}")
    d = tables.dump_value(dump, posts)
    site_value = site if isinstance(site, Column) else F.lit(site)
    mine = tables.in_dump(posts, d).where(
        (F.col("site") == site_value) & (F.col("owner_user_id") == F.lit(user_id)))
    df = tables.distinct_rows(mine, ["site", "id"],
                              ["post_type_id", "creation_date", "comment_count"])
    if filter == "commented":
        df = has_comments(df)
    elif filter == "recent":
        df = after(df, window_cutoff(tables.as_of_value(as_of, d), days, cutoff))
    return df.select("site", "id", "post_type_id", "creation_date", "comment_count")


def body_text(posts: DataFrame) -> DataFrame:
    """Tag-stripped body of every distinct (site, id, dump_date) post row."""
    df = tables.distinct_rows(posts, ["site", "id", "dump_date"], ["body"])
    return df.select("site", "id", "dump_date", strip_tags("body").alias("body_text"))


# Reference SQL (DuckDB dialect), newest dump, as_of at the end of the dump
# date, 120 days, exact cutoff.
NEWEST = "WITH d AS (SELECT max(dump_date) AS dump FROM posts)"
EXACT_CUTOFF = "(SELECT CAST(dump + 1 AS TIMESTAMP) - INTERVAL 120 DAY FROM d)"

CLEAN_POSTS_SQL = NEWEST + """
SELECT DISTINCT * REPLACE (regexp_replace(body, '<[^>\\n]*>', '', 'g') AS body) FROM posts
WHERE dump_date = (SELECT dump FROM d) AND owner_user_id IS NOT NULL
"""

DROP_OWNERLESS_SQL = NEWEST + """
SELECT DISTINCT site, id, owner_user_id, creation_date FROM posts
WHERE dump_date = (SELECT dump FROM d) AND owner_user_id IS NOT NULL
"""

COMMENTED_POSTS_SQL = NEWEST + """
SELECT DISTINCT site, id, owner_user_id, creation_date, comment_count FROM posts
WHERE dump_date = (SELECT dump FROM d) AND comment_count > 0
"""

RECENT_POSTS_SQL = NEWEST + """
SELECT DISTINCT site, id, owner_user_id, creation_date FROM posts
WHERE dump_date = (SELECT dump FROM d) AND creation_date > """ + EXACT_CUTOFF

POSTS_OF_USER_SQL = NEWEST + """
SELECT DISTINCT site, id, post_type_id, creation_date, comment_count FROM posts
WHERE dump_date = (SELECT dump FROM d) AND owner_user_id = -1
  AND site = (SELECT min(site) FROM sites)
"""

STRIP_TAGS_SQL = """
SELECT DISTINCT site, id, dump_date, regexp_replace(body, '<[^>\\n]*>', '', 'g') FROM posts
"""
