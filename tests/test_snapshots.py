"""Snapshot merges, the activity upsert and the database loaders."""

from __future__ import annotations

import os

from sitepulse import jobs
from sitepulse.plans import activity, snapshots
from sitepulse.sources.tables import load
from tests.compare import assert_same, duck, rows_of

MERGED_POSTS_SQL = snapshots.MERGE_POST_SNAPSHOTS_SQL


def test_merge_post_snapshots(spark, sf001, scratch):
    got = jobs.merge_post_snapshots(spark, sf001, target=os.path.join(scratch, "posts"))
    assert_same(got, duck(sf001), MERGED_POSTS_SQL)


def test_merge_is_idempotent(spark, sf001, scratch):
    target = os.path.join(scratch, "posts")
    posts = load(spark, sf001, "posts")
    first = rows_of(snapshots.merge_post_snapshots(spark, posts, target))
    for dump in snapshots.dump_dates(posts):
        assert rows_of(snapshots.merge_post_snapshots(spark, posts, target, [dump])) == first


def test_upsert_user_activity(spark, sf001, scratch):
    users, posts = load(spark, sf001, "users"), load(spark, sf001, "posts")
    got = snapshots.upsert_user_activity(spark, users, posts, os.path.join(scratch, "ua"))
    expected = None
    for d in snapshots.dump_dates(posts):
        part = activity.user_activity(users, posts, d)
        expected = part if expected is None else expected.join(
            part.select("site", "id"), ["site", "id"], "left_anti").unionByName(part)
    first = rows_of(got)
    assert first == rows_of(expected)
    oldest = snapshots.dump_dates(users)[:1]
    assert rows_of(snapshots.upsert_user_activity(
        spark, users, posts, os.path.join(scratch, "ua"), dumps=oldest)) == first


def test_loading_twice_reports_the_same_rows(spark, sf0001):
    url = jobs.local_database_url()
    first = rows_of(jobs.load_comments_votes(spark, sf0001, url=url))
    assert first == rows_of(jobs.load_comments_votes(spark, sf0001, url=url))


def test_dump_changes_see_every_column(spark, odd):
    assert_same(snapshots.dump_changes(load(spark, odd, "posts")), duck(odd), snapshots.DUMP_CHANGES_SQL)


def _changes(spark, *values):
    return spark.createDataFrame([("s", *v) for v in values], "site string, id bigint, v string, day int")


def test_database_append_doubles(spark, sf0001):
    url = jobs.local_database_url()
    once = rows_of(jobs.user_activity_to_database(spark, sf0001, url=url, table="UA"))
    assert once == rows_of(jobs.user_activity(spark, sf0001))
    twice = jobs.user_activity_to_database(spark, sf0001, url=url, table="UA")
    assert twice.count() == 2 * len(once)


def test_catalog_append_doubles(spark, sf0001, scratch):
    once = rows_of(jobs.user_activity_to_catalog(spark, sf0001, table="ua_once",
                                                 location=os.path.join(scratch, "db")))
    assert once == rows_of(jobs.user_activity(spark, sf0001))
    again = jobs.user_activity_to_catalog(spark, sf0001, table="ua_once")
    assert again.count() == 2 * len(once)


def test_load_comments_votes(spark, sf0001):
    got = {(r.table_name, r.site): r.rows_written for r in jobs.load_comments_votes(spark, sf0001).collect()}
    comments = load(spark, sf0001, "comments").dropDuplicates(["site", "id"])
    votes = load(spark, sf0001, "votes")
    want = {("comments", r.site): r["count"] for r in comments.groupBy("site").count().collect()}
    want.update({("votes", r.site): r["count"] for r in votes.groupBy("site").count().collect()})
    assert got == want


def test_messages_keep_nulls(spark, sf0001):
    import json
    msgs = jobs.user_activity_messages(spark, sf0001).collect()
    result = jobs.user_activity(spark, sf0001)
    assert len(msgs) == result.count()
    first = json.loads(msgs[0].value)
    assert set(first) == set(result.columns)
    assert msgs[0].key == f"{first['site']}:{first['id']}"


def test_activity_by_dump_equals_union_of_dumps(spark, sf001):
    from sitepulse.plans import snapshots as snaps
    users, posts = load(spark, sf001, "users"), load(spark, sf001, "posts")
    got = snaps.user_activity_by_dump(users, posts)
    parts = [activity.user_activity(users, posts, d) for d in snaps.dump_dates(posts)]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    assert rows_of(got) == rows_of(union)
    assert_same(got, duck(sf001), snaps.USER_ACTIVITY_BY_DUMP_SQL)


def test_dump_changes_matches_sql(spark, sf001, odd):
    from sitepulse.plans import snapshots as snaps
    for root in (sf001, odd):
        assert_same(jobs.dump_changes(spark, root), duck(root), snaps.DUMP_CHANGES_SQL)


def test_upsert_matches_sql(spark, sf001, scratch):
    got = jobs.upsert_user_activity(spark, sf001, target=os.path.join(scratch, "ua"))
    assert_same(got, duck(sf001), snapshots.UPSERT_USER_ACTIVITY_SQL)


def test_loader_counts_match_sql(spark, sf0001):
    assert_same(jobs.load_comments_votes(spark, sf0001), duck(sf0001), jobs.LOAD_COMMENTS_VOTES_SQL)


def test_user_activity_changes(spark, sf001, odd):
    for root in (sf001, odd):
        assert_same(jobs.user_activity_changes(spark, root), duck(root), snapshots.USER_ACTIVITY_CHANGES_SQL)
