"""The per-user activity report: DuckDB reference SQL and hand-built cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row

from sitepulse import jobs
from sitepulse.plans import activity
from tests.compare import assert_same, duck, rows_of

T = dt.datetime


def test_user_activity_matches_sql(spark, sf001):
    assert_same(jobs.user_activity(spark, sf001), duck(sf001), activity.USER_ACTIVITY_SQL)


def test_spark_compat_matches_sql(spark, sf001):
    assert_same(jobs.user_activity_spark_compat(spark, sf001), duck(sf001),
                activity.USER_ACTIVITY_SPARK_COMPAT_SQL)


def test_pandas_compat_matches_sql(spark, sf001):
    assert_same(jobs.user_activity_pandas_compat(spark, sf001), duck(sf001),
                activity.USER_ACTIVITY_PANDAS_COMPAT_SQL)


def test_odd_tables_match_sql(spark, odd):
    assert_same(jobs.user_activity(spark, odd), duck(odd), activity.USER_ACTIVITY_SQL)


def _golden(spark):
    """Six users and thirteen posts covering ties, cutoffs, orphans and nulls."""
    d = dt.date(2022, 3, 1)
    users = spark.createDataFrame(
        [Row(site="s", id=i, display_name=f"u{i}", dump_date=d) for i in (-1, 1, 2, 3, 4, 5)]
        + [Row(site="s", id=1, display_name="u1", dump_date=d)],  # an exact repeat
        "site string, id bigint, display_name string, dump_date date")
    rows = [
        (1, 1, T(2021, 1, 10, 8), 2), (2, 1, T(2022, 2, 1, 9, 30, 0, 250000), 1),
        (3, 1, T(2021, 6, 1), 3), (4, 1, T(2022, 2, 20), 0), (5, 2, T(2021, 11, 1, 6), 0),
        (6, 2, T(2021, 11, 1, 12), None), (7, 2, T(2021, 11, 1), 0), (8, None, T(2022, 2, 2), 5),
        (9, 99, T(2022, 2, 3), 1), (10, -1, T(2020, 5, 5), 0), (11, 4, T(2022, 4, 1), 1),
        (12, 5, T(2021, 12, 24, 18), 1), (13, 5, T(2021, 12, 24, 18), 4),
        (3, 1, T(2021, 6, 1), 3),  # an exact repeat
    ]
    posts = spark.createDataFrame(
        [Row(site="s", id=i, owner_user_id=o, creation_date=c, comment_count=n,
             body="<p>x</p>", dump_date=d) for i, o, c, n in rows],
        "site string, id bigint, owner_user_id bigint, creation_date timestamp_ntz, "
        "comment_count int, body string, dump_date date")
    return users, posts


AS_OF = T(2022, 3, 1, 12)


def _metrics(df):
    return {r[1]: tuple(r[-3:]) for r in rows_of(df.select("site", "id", *df.columns[-3:]))}


def test_golden_default(spark):
    users, posts = _golden(spark)
    got = _metrics(activity.user_activity(users, posts, as_of=AS_OF))
    assert got == {
        -1: (1, None, 0), 1: (4, T(2022, 2, 1, 9, 30, 0, 250000), 2), 2: (3, None, 0),
        3: (0, None, 0), 4: (1, T(2022, 4, 1), 1), 5: (2, T(2021, 12, 24, 18), 2)}


def test_golden_spark_compat(spark):
    users, posts = _golden(spark)
    got = _metrics(activity.user_activity_spark_compat(users, posts, as_of=AS_OF))
    assert got == {
        -1: (1, None, None), 1: (4, T(2022, 2, 1, 9, 30, 0, 250000), 2), 2: (3, None, 2),
        3: (None, None, None), 4: (1, T(2022, 4, 1), 1), 5: (2, T(2021, 12, 24, 18), 2)}


def test_golden_pandas_compat(spark):
    users, posts = _golden(spark)
    got = _metrics(activity.user_activity_pandas_compat(users, posts, as_of=AS_OF))
    assert got[1] == (4, T(2021, 6, 1), 2)
    assert got[2] == (3, None, 0)


def test_site_filter_and_url(spark, sf001):
    assert activity.site_from_archive_url("https://x.example/a/cooking.example.7z") == "cooking.example"
    assert activity.site_from_archive_url("https://x.example/a/big.example-Posts.7z") == "big.example-Posts"
    full = jobs.user_activity(spark, sf001)
    site = full.select("site").first()[0]
    one = jobs.site_user_activity(spark, sf001, archive_url=f"https://d.example/{site}.7z")
    assert rows_of(one) == rows_of(full.where(full.site == site))


def _formatted_plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")


def test_plan_reads_posts_once_prunes_body_and_joins_once(spark, sf001):
    plan = _formatted_plan(jobs.user_activity(spark, sf001))
    main = plan.split("===== Subqueries =====")[0]
    assert "EvalPython" not in plan
    scans = [blk for blk in main.split("\n\n") if "Scan parquet" in blk and "posts.parquet" in blk]
    assert len(scans) == 1
    assert "body" not in scans[0].split("ReadSchema:")[1]
    assert "IsNotNull(owner_user_id)" in scans[0]
    tree = main.split("\n\n")[0]
    assert tree.count("Join") == 1


def test_as_of_literal_ignores_time_zones(spark):
    from sitepulse.sources.tables import timestamp_literal
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = spark.range(1).select(timestamp_literal(T(2022, 3, 13, 2, 30)).alias("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == T(2022, 3, 13, 2, 30)
