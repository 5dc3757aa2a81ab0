"""Successive dumps kept as current tables instead of appended reports.

Each dump adds its rows to a table of changes (see ``sinks.changes``), and
readers see every ``(site, id)`` as the newest ``dump_date`` has it. Loading a
dump costs that dump's rows, and loading one again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.plans.activity import user_activity
from sitepulse.sinks.changes import current_rows, write_changes
from sitepulse.sources import tables


def dump_dates(df: DataFrame) -> list:
    """The distinct dump dates of a table, oldest first (a handful of values)."""
    return [r[0] for r in df.select("dump_date").distinct().orderBy("dump_date").collect()]


def _of(df: DataFrame, dumps: list | None) -> DataFrame:
    return df.where(F.col("dump_date").isin(dumps)) if dumps else df


def merge_post_snapshots(spark: SparkSession, posts: DataFrame, target: str,
                         dumps: list | None = None) -> DataFrame:
    """Add the dumps of ``posts`` to ``target``; return its current posts.

    ``is_deleted`` marks posts that are missing from the newest dump stored.
    """
    write_changes(_of(posts, dumps), target)
    newest = spark.read.parquet(target).select(F.max("dump_date")).scalar()
    return current_rows(spark, target, ["site", "id"], ["dump_date"]).select(
        *posts.columns, (F.col("dump_date") < newest).alias("is_deleted"))


def upsert_user_activity(spark: SparkSession, users: DataFrame, posts: DataFrame, target: str,
                         as_of=None, days: int = 120, dumps: list | None = None) -> DataFrame:
    """Add the dumps' user activity to ``target``; return one current row per user.

    Without ``as_of`` all dumps are computed in one pass; with it, each by itself.
    """
    if as_of is None:
        reports = [_of(user_activity_by_dump(users, posts, days), dumps)]
    else:
        reports = [user_activity(users, posts, d, as_of, days) for d in dumps or dump_dates(users)]
    for report in reports:
        write_changes(report, target)
    return current_rows(spark, target, ["site", "id"], ["dump_date"])


def user_activity_by_dump(users: DataFrame, posts: DataFrame, days: int = 120) -> DataFrame:
    """The activity report for every dump at once, each dump with its own as_of.

    One pass over all dumps: posts are de-duplicated per (dump_date, site, id)
    and aggregated per (dump_date, site, owner); ``as_of`` is the end of each
    row's dump date. Equals the union of the per-dump reports.
    """
    from sitepulse.plans.activity import LAST, TOTAL, recent_column

    p = tables.distinct_rows(posts.where(F.col("owner_user_id").isNotNull()),
                             ["dump_date", "site", "id"], ["owner_user_id", "creation_date", "comment_count"])
    start = tables.dump_end(F.col("dump_date")) - F.make_dt_interval(F.lit(days))
    m = p.groupBy("dump_date", "site", F.col("owner_user_id").alias("id")).agg(
        F.count(F.lit(1)).alias("total"),
        F.max(F.when(F.col("comment_count") > 0, F.col("creation_date"))).alias("last_at"),
        F.count_if(F.col("creation_date") > start).alias("recent"))
    u = tables.distinct_rows(users, ["dump_date", "site", "id"])
    out = u.join(m, ["dump_date", "site", "id"], "left")
    return out.select(*u.columns,
                      F.coalesce("total", F.lit(0)).cast("bigint").alias(TOTAL),
                      F.col("last_at").alias(LAST),
                      F.coalesce("recent", F.lit(0)).cast("bigint").alias(recent_column(days)))


def user_activity_changes(users: DataFrame, posts: DataFrame, days: int = 120) -> DataFrame:
    """What each full dump changes in the activity report: users that are new, changed or gone.

    All dumps are reported in one pass, and each user's rows are compared in
    order of time. ``dump_date`` and ``change`` come with the users' columns
    and metrics as of that dump, null if they are gone; applied in order, the
    changes give the report of each dump.
    """
    report = user_activity_by_dump(users, posts, days)
    compared = [c for c in report.columns if c not in ("dump_date", "site", "id")]
    order = Window.orderBy("dump_date")
    # One row for each dump.
    dumps = users.select("dump_date").distinct().select(
        "dump_date", F.row_number().over(order).alias("place"), F.lead("dump_date").over(order).alias("next_dump"))
    user = Window.partitionBy("site", "id").orderBy("dump_date")
    state = report.join(F.broadcast(dumps), "dump_date").withColumn("now", F.struct(*compared)).withColumns({
        "was": F.when(F.lag("place").over(user) == F.col("place") - 1, F.lag("now").over(user)),
        "stays": F.coalesce(F.lead("place").over(user) == F.col("place") + 1, F.lit(False))})
    kind = F.when(F.col("was").isNull(), "new").when(F.col("was") != F.col("now"), "changed")
    empty = F.lit(None).cast(state.schema["now"].dataType)
    change = lambda when, dump, name, values: F.when(when, F.struct(
        dump.alias("dump_date"), name.alias("change"), values.alias("values")))
    return state.select("site", "id", F.explode(F.array(
        change(kind.isNotNull(), F.col("dump_date"), kind, F.col("now")),
        change(~F.col("stays") & F.col("next_dump").isNotNull(), F.col("next_dump"), F.lit("gone"), empty),
    )).alias("step")).where("step is not null").select(
        "step.dump_date", "site", "id", "step.change", *[F.col("step.values")[c].alias(c) for c in compared])


def _state(posts: DataFrame) -> DataFrame:
    """A digest of all columns but the dump date, so that whole posts needn't be shuffled."""
    compared = [c for c in posts.columns if c not in ("site", "id", "dump_date")]
    return posts.select("site", "id", "dump_date", F.xxhash64(*[
        x for c in compared for x in (F.col(c), F.col(c).isNull())]).alias("state")).dropDuplicates(
        ["dump_date", "site", "id"])


def dump_changes(posts: DataFrame) -> DataFrame:
    """Per site and dump: posts new, changed, deleted and unchanged since the previous dump.

    Each snapshot row meets the same post's row of the previous dump in one
    full outer join on (site, id, dump). The dump order comes from the
    distinct dump dates, a handful of rows.
    """
    snap = _state(posts)
    dumps = posts.select("dump_date").distinct()
    order = Window.orderBy("dump_date")
    steps = dumps.select(F.col("dump_date"), F.lag("dump_date").over(order).alias("prev_dump"))
    cur = snap.join(F.broadcast(steps), "dump_date").select(
        "site", "id", "dump_date", "prev_dump", F.col("state").alias("now"))
    nxt = steps.select(F.col("prev_dump").alias("from_dump"), F.col("dump_date").alias("to_dump"))
    before = (snap.join(F.broadcast(nxt), snap["dump_date"] == nxt["from_dump"])
              .select("site", "id", F.col("to_dump").alias("dump_date"), F.col("state").alias("was")))
    both = cur.join(before, ["site", "id", "dump_date"], "full_outer")
    kind = (F.when(F.col("was").isNull(), "new").when(F.col("now").isNull(), "deleted")
            .when(F.col("now") == F.col("was"), "unchanged").otherwise("changed"))
    counted = both.groupBy("site", "dump_date").agg(
        *[F.count_if(kind == k).alias(f"{k}_posts") for k in ("new", "changed", "deleted", "unchanged")])
    return counted


USER_ACTIVITY_BY_DUMP_SQL = """
WITH p AS (SELECT DISTINCT dump_date, site, id, owner_user_id, creation_date, comment_count FROM posts
           WHERE owner_user_id IS NOT NULL),
u AS (SELECT DISTINCT * FROM users),
m AS (SELECT dump_date, site, owner_user_id AS id, count(*) AS total,
             max(CASE WHEN comment_count > 0 THEN creation_date END) AS last_at,
             count(*) FILTER (WHERE creation_date > CAST(dump_date + 1 AS TIMESTAMP) - INTERVAL 120 DAY) AS recent
      FROM p GROUP BY 1, 2, 3)
SELECT u.*, coalesce(m.total, 0), m.last_at, coalesce(m.recent, 0)
FROM u LEFT JOIN m ON u.dump_date = m.dump_date AND u.site = m.site AND u.id = m.id
"""

# Over the tables of full monthly dumps.
USER_ACTIVITY_CHANGES_SQL = """
WITH a AS (""" + USER_ACTIVITY_BY_DUMP_SQL.replace("FROM posts", "FROM monthly_posts").replace(
    "FROM users", "FROM monthly_users").replace(
    "coalesce(m.total, 0), m.last_at, coalesce(m.recent, 0)",
    "coalesce(m.total, 0) AS total, m.last_at, coalesce(m.recent, 0) AS recent") + """),
d AS (SELECT dump_date, lag(dump_date) OVER (ORDER BY dump_date) AS prev FROM (SELECT DISTINCT dump_date FROM monthly_users)),
b AS (SELECT a.* EXCLUDE (dump_date), d.dump_date FROM a JOIN d ON a.dump_date = d.prev)
SELECT coalesce(a.dump_date, b.dump_date), coalesce(a.site, b.site), coalesce(a.id, b.id),
       CASE WHEN b.id IS NULL THEN 'new' WHEN a.id IS NULL THEN 'gone' ELSE 'changed' END,
       a.reputation, a.creation_date, a.display_name, a.total, a.last_at, a.recent
FROM a FULL JOIN b ON a.dump_date = b.dump_date AND a.site = b.site AND a.id = b.id
WHERE a.id IS NULL OR b.id IS NULL OR (a.reputation, a.creation_date, a.display_name, a.total, a.last_at, a.recent)
      IS DISTINCT FROM (b.reputation, b.creation_date, b.display_name, b.total, b.last_at, b.recent)
"""

DUMP_CHANGES_SQL = """
WITH r AS (SELECT DISTINCT * FROM posts),
s AS (SELECT dump_date, site, id, to_json({'a': post_type_id, 'b': parent_id, 'c': accepted_answer_id,
    'd': owner_user_id, 'e': owner_display_name, 'f': last_editor_user_id, 'g': creation_date,
    'h': last_activity_date, 'i': closed_date, 'j': score, 'k': view_count, 'l': answer_count,
    'm': comment_count, 'n': favorite_count, 'o': title, 'p': tags, 'q': body, 'r': content_license})::VARCHAR
    AS state FROM r),
d AS (SELECT dump_date, lag(dump_date) OVER (ORDER BY dump_date) AS prev_dump
      FROM (SELECT DISTINCT dump_date FROM posts)),
cur AS (SELECT s.*, d.prev_dump FROM s JOIN d USING (dump_date)),
was AS (SELECT s.*, d.dump_date AS next_dump FROM s JOIN d ON d.prev_dump = s.dump_date),
j AS (SELECT coalesce(c.site, w.site) AS site, coalesce(c.dump_date, w.next_dump) AS dump_date,
             CASE WHEN w.id IS NULL THEN 'new' WHEN c.id IS NULL THEN 'deleted'
                  WHEN c.state = w.state THEN 'unchanged'
                  ELSE 'changed' END AS kind
      FROM cur c FULL OUTER JOIN was w ON c.site = w.site AND c.id = w.id AND c.dump_date = w.next_dump)
SELECT site, dump_date, count(*) FILTER (WHERE kind = 'new'), count(*) FILTER (WHERE kind = 'changed'),
       count(*) FILTER (WHERE kind = 'deleted'), count(*) FILTER (WHERE kind = 'unchanged')
FROM j GROUP BY 1, 2
"""

MERGE_POST_SNAPSHOTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM posts),
l AS (SELECT *, row_number() OVER (PARTITION BY site, id ORDER BY dump_date DESC) AS rn FROM r)
SELECT * EXCLUDE (rn), dump_date <> (SELECT max(dump_date) FROM posts) AS is_deleted FROM l WHERE rn = 1
"""

UPSERT_USER_ACTIVITY_SQL = """
WITH a AS (""" + USER_ACTIVITY_BY_DUMP_SQL + """),
r AS (SELECT *, row_number() OVER (PARTITION BY site, id ORDER BY dump_date DESC) AS rn FROM a)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1
"""
