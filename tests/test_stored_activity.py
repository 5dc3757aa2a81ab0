"""The activity report from stored counts equals the one from posts."""

from __future__ import annotations

import uuid

import pytest

from sitepulse import jobs
from sitepulse.plans import stored_activity
from sitepulse.plans.activity import USER_ACTIVITY_SQL, user_activity
from sitepulse.sources.tables import load
from tests.compare import assert_same, duck, rows_of


def _tables(spark, root):
    return load(spark, root, "users"), load(spark, root, "posts")


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_report_from_counts_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    columns = load(spark, root, "users").columns
    got = jobs.user_activity_from_counts(spark, root)
    assert_same(got.select(*columns, *got.columns[len(columns):]), duck(root), USER_ACTIVITY_SQL)


def test_other_windows_and_dumps_need_no_posts(spark, sf0001, scratch):
    users, posts = _tables(spark, sf0001)
    prefix = f"windows_{uuid.uuid4().hex[:8]}"
    dumps = [r[0] for r in posts.select("dump_date").distinct().orderBy("dump_date").collect()]
    for dump in dumps:
        jobs.user_activity_from_counts(spark, sf0001, prefix=prefix, location=scratch, dump=dump, buckets=3)
    stored_activity.store(users, posts, f"sitepulse.{prefix}", dumps[0])
    for dump in dumps:
        for until, as_of, days in ((None, None, 30), ("2020-01-31", "2020-02-01", 400)):
            got = stored_activity.report(spark, f"sitepulse.{prefix}", dump, until, days)
            want = user_activity(users, posts, dump, as_of, days)
            assert rows_of(got.select(*want.columns)) == rows_of(want)


def test_a_post_at_midnight_is_not_recent(spark, scratch):
    users = spark.sql("select 'a' site, 1L id, date'2024-06-30' dump_date")
    posts = spark.sql("""select 'a' site, id, 1L owner_user_id, t creation_date, 1 comment_count, date'2024-06-30' dump_date
        from values (1L, timestamp_ntz'2024-06-21 00:00:00'), (2L, timestamp_ntz'2024-06-21 00:00:01'),
                    (2L, timestamp_ntz'2024-06-21 00:00:01') as v(id, t)""")
    spark.sql("create database if not exists sitepulse")
    prefix = f"sitepulse.midnight_{uuid.uuid4().hex[:8]}"
    stored_activity.store(users, posts, prefix, buckets=2)
    row = stored_activity.report(spark, prefix, days=10).first()
    assert (row["Total_number_of_posts_created"], row["Number_of_posts_in_the_last_10_days"]) == (2, 1)
