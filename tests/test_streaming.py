"""Streams equal their batch counterparts, across a stop and a restart."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sitepulse import jobs
from sitepulse.plans import activity
from sitepulse.sources import tables
from sitepulse.sources.tables import load
from sitepulse.streaming import live
from tests.compare import assert_same, duck, rows_of


def _split(root: str, name: str, dest: str, parts: int) -> list[str]:
    """Copy a table into ``parts`` files in stored order; return their paths."""
    t = pq.read_table(os.path.join(root, f"{name}.parquet"))
    step = -(-t.num_rows // parts)
    os.makedirs(dest, exist_ok=True)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        paths.append(path)
    return paths


def _hide(paths):
    for p in paths:
        os.rename(p, p + ".hold")


def _show(paths):
    for p in paths:
        os.rename(p + ".hold", p)


@pytest.mark.parametrize("job", [
    "stream_active_users",
    "stream_dedup_posts",
    "stream_landed_posts",
    "stream_posts_per_site_hour",
    "stream_recent_activity_live",
    "stream_user_comment_counts",
])
def test_tables_stored_as_folders_stream_like_single_files(spark, sf0001, scratch, job):
    for table in ("users", "posts", "comments", "dump_lines"):
        _split(sf0001, table, os.path.join(scratch, f"{table}.parquet"), 3)
    got = rows_of(getattr(jobs, job)(spark, scratch))
    assert got and got == rows_of(getattr(jobs, job)(spark, sf0001))


def test_stream_dedup_posts(spark, sf001, scratch):
    got = jobs.stream_dedup_posts(spark, sf001, work=scratch)
    want = load(spark, sf001, "posts").dropDuplicates(["site", "id", "dump_date"])
    assert rows_of(got.select(*want.columns)) == rows_of(want)


def test_stream_posts_per_site_hour(spark, sf001, scratch):
    got = jobs.stream_posts_per_site_hour(spark, sf001, work=scratch)
    sql = """
    WITH d AS (SELECT CAST(max(dump_date) + 1 AS TIMESTAMP) AS as_of FROM posts),
    p AS (SELECT site, id, arg_min(post_type_id, 0) AS t, arg_min(creation_date, 0) AS c FROM posts
          WHERE post_type_id IN (1, 2) AND creation_date <= (SELECT as_of FROM d) GROUP BY site, id)
    SELECT site, date_trunc('hour', c), count(*) FILTER (WHERE t = 1), count(*) FILTER (WHERE t = 2)
    FROM p GROUP BY 1, 2
    """
    assert_same(got, duck(sf001), sql)


def test_stream_user_comment_counts(spark, sf001, scratch):
    got = jobs.stream_user_comment_counts(spark, sf001, work=scratch)
    sql = """SELECT site, user_id, count(DISTINCT id), max(creation_date) FROM comments
             WHERE user_id IS NOT NULL GROUP BY 1, 2"""
    assert_same(got, duck(sf001), sql)


def test_live_activity_ages_without_new_posts(spark, sf001, scratch):
    jobs.stream_recent_activity_live(spark, sf001, work=scratch)
    users, posts = load(spark, sf001, "users"), load(spark, sf001, "posts")
    counts = []
    for now in ("2024-06-30 00:00:00", "2024-07-01 13:45:10", "2024-09-15 06:00:00", "2031-01-01 00:00:00"):
        got = live.live_activity(spark, tables.dump_users(users, posts), scratch, now=now)
        assert rows_of(got) == rows_of(activity.user_activity(users, posts, as_of=now))
        counts.append(got.agg({activity.recent_column(120): "sum"}).first()[0])
    assert counts == sorted(counts, reverse=True) and counts[0] > counts[2] > counts[3] == 0


def test_active_users_equal_a_count_day_by_day(spark, sf0001, scratch):
    assert_same(jobs.stream_active_users(spark, sf0001, work=scratch), duck(sf0001), live.ACTIVE_USERS_SQL)


def test_a_post_at_midnight_leaves_the_window_a_day_sooner(spark):
    day = dt.date(2024, 1, 1)
    owned = spark.createDataFrame([("s", 1, day, True), ("s", 2, day, False), ("s", 2, dt.date(2024, 1, 4), False), ("s", 3, day, False)],
                                  "site string, owner_user_id bigint, day date, at_midnight boolean")
    users = spark.createDataFrame([("s", 1), ("s", 2)], "site string, id bigint")
    got = live.active_users_by_day(owned, users, F.lit(dt.date(2024, 1, 8)), 3).orderBy("day").collect()
    assert [(r["active"], r["joined"], r["lapsed"]) for r in got] == [
        (2, 2, 0), (2, 0, 0), (1, 0, 1), (1, 0, 0), (1, 0, 0), (1, 0, 0), (0, 0, 1), (0, 0, 0)]


def _as_tuple(q):
    return q if isinstance(q, tuple) else (q,)
