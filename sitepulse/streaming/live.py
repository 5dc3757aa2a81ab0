"""Activity within a window that moves with the clock.

A stream keeps the owners' posts counted by day. What is recent at any moment
is then a sum over whole days, plus the single posts of the one day that the
window's edge cuts through. Time can pass without a look at older posts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitepulse.plans.activity import LAST, TOTAL, recent_column
from sitepulse.sinks.changes import BATCH, write_changes
from sitepulse.sources.tables import timestamp_literal

_DAY = ["site", "owner_user_id", "day", "at_midnight"]
_POST = "site string, id bigint, owner_user_id bigint, creation_date timestamp_ntz, comment_count int"


def start_owner_days(posts: DataFrame, target: str, checkpoint: str, dump=None,
                     available_now: bool = True) -> StreamingQuery:
    """Count each owned post of ``dump`` (all dumps if None) once, by owner and day, below ``target``.

    ``days`` there holds the counts, ``posts`` the posts in order of time. A
    batch adds only its own rows.
    """
    if dump is not None:
        posts = posts.where(F.col("dump_date") == F.lit(dump))
    once = (posts.where(F.col("owner_user_id").isNotNull())
            .select("site", "id", "owner_user_id", "creation_date", "comment_count")
            .dropDuplicates(["site", "id"]))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            day = F.to_date("creation_date")
            days = batch.groupBy("site", "owner_user_id", day.alias("day"), (
                F.col("creation_date") == day.cast("timestamp_ntz")).alias("at_midnight")).agg(
                F.count("*").alias("n"), F.max(F.when(F.col("comment_count") > 0, F.col("creation_date"))).alias("last_at"))
            write_changes(days.withColumn(BATCH, F.lit(batch_id).cast("long")), f"{target}/days", str(batch_id))
            write_changes(batch.sort("creation_date"), f"{target}/posts", str(batch_id))
        finally:
            batch.unpersist()

    writer = once.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def owner_days(spark: SparkSession, target: str) -> DataFrame:
    """The stored counts; a batch that was written twice after a failure counts once."""
    return spark.read.parquet(f"{target}/days").dropDuplicates([*_DAY, BATCH]).drop("write", BATCH)


def live_activity(spark: SparkSession, users: DataFrame, target: str, days: int = 120, now=None) -> DataFrame:
    """Activity of ``users``, one row each, with a recent window that ends at ``now``, by default the current time."""
    start = (F.localtimestamp() if now is None else timestamp_literal(now)) - F.make_dt_interval(F.lit(days))
    edge = F.to_date(start)
    counted = owner_days(spark, target).groupBy("site", "owner_user_id").agg(
        F.sum("n").alias("total"), F.max("last_at").alias("last_at"),
        F.sum(F.when(F.col("day") > edge, F.col("n"))).alias("whole_days"))
    # Posts lie in order of time, so the filter leaves out most of their files' row groups.
    cut = spark.read.schema(_POST).parquet(f"{target}/posts").where(
        (F.col("creation_date") > start) & (F.col("creation_date") < F.date_add(edge, 1).cast("timestamp_ntz"))).select(
        "site", "id", "owner_user_id").distinct().groupBy("site", "owner_user_id").agg(F.count("*").alias("edge_day"))
    activity = counted.join(cut, ["site", "owner_user_id"], "left").withColumnRenamed("owner_user_id", "id")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return users.join(activity, ["site", "id"], "left").select(
        *users.columns, count("total").alias(TOTAL), F.col("last_at").alias(LAST),
        (count("whole_days") + count("edge_day")).alias(recent_column(days)))


def active_users_by_day(owned: DataFrame, users: DataFrame, last_day: Column, days: int = 120) -> DataFrame:
    """Per site and day, the ``users`` with a post in the ``days`` before the day's end.

    ``owned`` has rows of ``site``, ``owner_user_id``, ``day`` and
    ``at_midnight``; days after ``last_day`` don't count. A post makes its
    owner active from its day on. Stretches of activity that touch are joined
    up first, so each user adds one row when they become active and one when
    they lapse, not one for each day between. ``joined`` and ``lapsed`` count these.
    """
    # A post at midnight leaves the window one day sooner than any later one of that day.
    until = F.date_add("day", days - 1 - F.col("at_midnight").cast("int"))
    posts = owned.where(F.col("day") <= last_day).join(
        users.select("site", F.col("id").alias("owner_user_id")), ["site", "owner_user_id"], "left_semi").groupBy(
        "site", "owner_user_id", "day").agg(F.max(until).alias("until"))
    user = Window.partitionBy("site", "owner_user_id").orderBy("day")
    before = F.max("until").over(user.rowsBetween(Window.unboundedPreceding, -1))
    new = F.col("before").isNull() | (F.col("day") > F.date_add("before", 1))
    marked = posts.withColumn("before", before).withColumn("next_day", F.lead("day").over(user)).withColumn(
        "reach", F.greatest("until", "before"))
    ends = F.col("next_day").isNull() | (F.col("next_day") > F.date_add("reach", 1))
    steps = marked.select("site", F.explode(F.array(
        F.when(new, F.struct("day", F.lit(1).alias("joined"), F.lit(0).alias("lapsed"))),
        F.when(ends, F.struct(F.date_add("reach", 1).alias("day"), F.lit(0).alias("joined"), F.lit(1).alias("lapsed"))),
    )).alias("step")).where("step is not null").select("site", "step.*").groupBy("site", "day").agg(
        F.sum("joined").alias("joined"), F.sum("lapsed").alias("lapsed"))
    calendar = posts.groupBy("site").agg(F.min("day").alias("first")).select(
        "site", F.explode(F.sequence("first", last_day)).alias("day"))
    so_far = Window.partitionBy("site").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(steps, ["site", "day"], "left").na.fill(0, ["joined", "lapsed"]).select(
        "site", "day", F.sum(F.col("joined") - F.col("lapsed")).over(so_far).alias("active"), "joined", "lapsed")


# Reference SQL (DuckDB dialect) for the newest dump and 120 days, day by day.
ACTIVE_USERS_SQL = """
WITH d AS (SELECT max(dump_date) AS dump FROM posts),
u AS (SELECT DISTINCT site, id AS owner_user_id FROM users WHERE dump_date = (SELECT dump FROM d)),
p AS (SELECT DISTINCT site, owner_user_id, creation_date AS t FROM posts SEMI JOIN u USING (site, owner_user_id)
      WHERE dump_date = (SELECT dump FROM d) AND creation_date < (SELECT dump + 1 FROM d)),
c AS (SELECT site, unnest(generate_series(min(t)::DATE, (SELECT dump FROM d), INTERVAL 1 DAY))::DATE AS day FROM p GROUP BY site),
a AS (SELECT DISTINCT c.site, c.day, p.owner_user_id FROM c JOIN p
      ON c.site = p.site AND p.t < c.day + 1 AND p.t > c.day + 1 - INTERVAL 120 DAY),
late AS (SELECT site, (day + 1)::DATE AS day, owner_user_id FROM a),
n AS (SELECT site, day, count(*) AS active FROM a GROUP BY ALL),
j AS (SELECT site, day, count(*) AS joined FROM a ANTI JOIN late USING (site, day, owner_user_id) GROUP BY ALL),
l AS (SELECT site, day, count(*) AS lapsed FROM late ANTI JOIN a USING (site, day, owner_user_id) GROUP BY ALL)
SELECT site, day, coalesce(active, 0), coalesce(joined, 0), coalesce(lapsed, 0)
FROM c LEFT JOIN n USING (site, day) LEFT JOIN j USING (site, day) LEFT JOIN l USING (site, day)
"""
