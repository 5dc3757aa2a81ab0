"""Per-user activity: the flagship report and its variants.

For every user of one dump: every users column, then

* ``Total_number_of_posts_created``: the user's distinct posts of any type;
* ``Creation_date_of_the_last_post``: date of the user's last post that has
  comments (``comment_count > 0``);
* ``Number_of_posts_in_the_last_<days>_days``: posts created strictly after
  ``as_of`` minus ``days``; there is no upper bound.

Plan: posts are cleaned (tags stripped, ownerless dropped), de-duplicated on
``(site, id)`` and aggregated once per owner with three conditional
aggregates; the per-owner result, one row per owner, is left-joined to the
distinct users. Aggregating before the join keeps the join input small and
absorbs prolific owners, and both sides arrive hash-partitioned on the join
key, so the join adds no shuffle of its own.

Three semantic options select between the two legacy definitions of the report:
``missing_counts`` (``zero`` or ``null`` for users without posts),
``last_by`` (``time``: greatest date; ``order``: the commented post with the
greatest id) and ``cutoff`` (``exact`` instant or calendar ``midnight``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.sinks import messages
from sitepulse.functions.text import strip_tags
from sitepulse.functions.time import window_cutoff
from sitepulse.operators.aggregates import activity_metrics
from sitepulse.sources import tables

USER_COLUMNS = ["site", "id", "reputation", "creation_date", "display_name",
                "last_access_date", "website_url", "location", "about_me", "views",
                "up_votes", "down_votes", "account_id", "dump_date"]

TOTAL = "Total_number_of_posts_created"
LAST = "Creation_date_of_the_last_post"


def recent_column(days: int) -> str:
    return f"Number_of_posts_in_the_last_{days}_days"


MISSING_COUNTS = ("zero", "null")


def activity_posts(posts: DataFrame) -> DataFrame:
    """Owned, tag-stripped posts reduced to the columns the metrics read.

    ``body`` is cleaned as part of the load; no metric reads it, so
    Catalyst drops the column (and the regex) from the scan.
    """
    owned = posts.where(F.col("owner_user_id").isNotNull())
    if "body" in posts.columns:
        owned = owned.withColumn("body", strip_tags("body"))
    return owned.select("site", "id", "owner_user_id", "creation_date", "comment_count")


def attach_activity(users: DataFrame, posts: DataFrame, as_of, days: int = 120,
                    missing_counts: str = "zero", last_by: str = "time",
                    cutoff: str = "exact") -> DataFrame:
    """Join per-owner metrics of ``posts`` to ``users`` on ``(site, id)``.

    ``users`` must be distinct on ``(site, id)`` and ``posts`` distinct on
    ``(site, id)``; ``as_of`` is a timestamp column.
    """
    if missing_counts not in MISSING_COUNTS:
        raise ValueError(f"missing_counts must be one of {MISSING_COUNTS}")
    start = window_cutoff(as_of, days, cutoff)
    metrics = activity_metrics(activity_posts(posts), start, last_by)
    metrics = metrics.withColumnRenamed("owner_user_id", "id")
    joined = users.join(metrics, ["site", "id"], "left")
    total, recent = F.col("total"), F.col("recent")
    if missing_counts == "zero":
        total, recent = F.coalesce(total, F.lit(0)), F.coalesce(recent, F.lit(0))
    else:
        # An inner join followed by COUNT gives no row, hence null, when
        # nothing qualifies; an owner without recent posts is such a case.
        recent = F.when(recent > 0, recent)
    return joined.select(
        *users.columns,
        total.cast("bigint").alias(TOTAL),
        F.col("last_commented_at").alias(LAST),
        recent.cast("bigint").alias(recent_column(days)))


def user_activity(users: DataFrame, posts: DataFrame, dump=None, as_of=None,
                  days: int = 120, missing_counts: str = "zero", last_by: str = "time",
                  cutoff: str = "exact") -> DataFrame:
    """Every user of one dump with the three activity metrics.

    ``dump`` defaults to the newest ``dump_date`` in posts and ``as_of`` to the
    end of that dump date.
    """
    d = tables.dump_value(dump, posts)
    owned = tables.in_dump(posts, d).where(F.col("owner_user_id").isNotNull())
    p = tables.distinct_rows(owned, ["site", "id"],
                             ["owner_user_id", "creation_date", "comment_count", "body"])
    u = tables.distinct_rows(tables.in_dump(users, d), ["site", "id"])
    return attach_activity(u, p, tables.as_of_value(as_of, d), days,
                           missing_counts, last_by, cutoff)


def user_activity_spark_compat(users: DataFrame, posts: DataFrame, dump=None, as_of=None,
                               days: int = 120) -> DataFrame:
    """Legacy SQL semantics: null counts, midnight cutoff, last by time."""
    return user_activity(users, posts, dump, as_of, days, "null", "time", "midnight")


def user_activity_pandas_compat(users: DataFrame, posts: DataFrame, dump=None, as_of=None,
                                days: int = 120) -> DataFrame:
    """Legacy per-user-loop semantics: zero counts, exact cutoff, last in id order."""
    return user_activity(users, posts, dump, as_of, days, "zero", "order", "exact")


def site_from_archive_url(archive_url: str) -> str:
    """Site named by an archive URL: its last path segment without a final '.7z'."""
    name = archive_url.rsplit("/", 1)[-1]
    return name[:-3] if name.endswith(".7z") else name


def site_user_activity(users: DataFrame, posts: DataFrame, archive_url: str, dump=None,
                       as_of=None, days: int = 120) -> DataFrame:
    """The flagship for the one site an archive URL names.

    The dump default is still the newest dump of the whole posts table; the
    site filter is applied to both inputs before any shuffle and reaches the
    Parquet scan as a pushed filter.
    """
    site = site_from_archive_url(archive_url)
    d = tables.dump_value(dump, posts)
    only = F.col("site") == F.lit(site)
    return user_activity(users.where(only), posts.where(only), d, as_of, days)


def user_activity_messages(activity: DataFrame) -> DataFrame:
    """Key/value records of an activity result for a message topic.

    key: ``site:id``; value: the row as a JSON object that keeps null fields.
    """
    value = F.to_json(F.struct(*[F.col(c) for c in activity.columns]),
                      messages.JSON_OPTIONS)
    key = F.concat(F.col("site"), F.lit(":"), F.col("id").cast("string"))
    return activity.select(key.alias("key"), value.alias("value"))


# Reference SQL (DuckDB dialect) for the default flagship: newest dump,
# as_of at the end of the dump date, 120 days, zero counts, last by time.
USER_ACTIVITY_SQL = """
WITH d AS (SELECT max(dump_date) AS dump FROM posts),
p AS (SELECT DISTINCT site, id, owner_user_id, creation_date, comment_count
      FROM posts WHERE dump_date = (SELECT dump FROM d) AND owner_user_id IS NOT NULL),
u AS (SELECT DISTINCT * FROM users WHERE dump_date = (SELECT dump FROM d)),
m AS (SELECT site, owner_user_id AS id, count(*) AS total,
             max(CASE WHEN comment_count > 0 THEN creation_date END) AS last_at,
             count(*) FILTER (WHERE creation_date >
                 (SELECT CAST(dump + 1 AS TIMESTAMP) - INTERVAL 120 DAY FROM d)) AS recent
      FROM p GROUP BY site, owner_user_id)
SELECT u.*, coalesce(m.total, 0) AS Total_number_of_posts_created,
       m.last_at AS Creation_date_of_the_last_post,
       coalesce(m.recent, 0) AS Number_of_posts_in_the_last_120_days
FROM u LEFT JOIN m ON u.site = m.site AND u.id = m.id
"""

USER_ACTIVITY_SPARK_COMPAT_SQL = """
WITH d AS (SELECT max(dump_date) AS dump FROM posts),
p AS (SELECT DISTINCT site, id, owner_user_id, creation_date, comment_count
      FROM posts WHERE dump_date = (SELECT dump FROM d) AND owner_user_id IS NOT NULL),
u AS (SELECT DISTINCT * FROM users WHERE dump_date = (SELECT dump FROM d)),
m AS (SELECT site, owner_user_id AS id, count(*) AS total,
             max(CASE WHEN comment_count > 0 THEN creation_date END) AS last_at,
             count(*) FILTER (WHERE creation_date > (SELECT CAST(CAST(
                 CAST(dump + 1 AS TIMESTAMP) - INTERVAL 120 DAY AS DATE) AS TIMESTAMP) FROM d)) AS recent
      FROM p GROUP BY site, owner_user_id)
SELECT u.*, m.total AS Total_number_of_posts_created,
       m.last_at AS Creation_date_of_the_last_post,
       CASE WHEN m.recent > 0 THEN m.recent END AS Number_of_posts_in_the_last_120_days
FROM u LEFT JOIN m ON u.site = m.site AND u.id = m.id
"""

USER_ACTIVITY_PANDAS_COMPAT_SQL = """
WITH d AS (SELECT max(dump_date) AS dump FROM posts),
p AS (SELECT DISTINCT site, id, owner_user_id, creation_date, comment_count
      FROM posts WHERE dump_date = (SELECT dump FROM d) AND owner_user_id IS NOT NULL),
u AS (SELECT DISTINCT * FROM users WHERE dump_date = (SELECT dump FROM d)),
m AS (SELECT site, owner_user_id AS id, count(*) AS total,
             arg_max(creation_date, id) FILTER (WHERE comment_count > 0) AS last_at,
             count(*) FILTER (WHERE creation_date >
                 (SELECT CAST(dump + 1 AS TIMESTAMP) - INTERVAL 120 DAY FROM d)) AS recent
      FROM p GROUP BY site, owner_user_id)
SELECT u.*, coalesce(m.total, 0) AS Total_number_of_posts_created,
       m.last_at AS Creation_date_of_the_last_post,
       coalesce(m.recent, 0) AS Number_of_posts_in_the_last_120_days
FROM u LEFT JOIN m ON u.site = m.site AND u.id = m.id
"""

SITE_USER_ACTIVITY_SQL = ("SELECT * FROM (" + USER_ACTIVITY_SQL
                          + ") WHERE site = 'cooking.example'")
