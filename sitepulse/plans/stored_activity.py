"""The activity report from stored counts, laid out so that reading it shuffles nothing.

A dump's owned posts are counted once by owner and day. These counts and the
users are stored as tables bucketed by site and user, so reports with other
windows or other dates group and join them bucket by bucket and never read a
post again. An owner has at most two rows a day, which keeps the buckets even
however many posts a single owner has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.plans.activity import LAST, TOTAL, recent_column
from sitepulse.sinks.catalog import write_bucketed
from sitepulse.sources import tables


def owner_days(posts: DataFrame) -> DataFrame:
    """Posts by dump, owner and day, those of midnight apart; repeated rows count once.

    A window that starts at midnight leaves out posts of that very instant.
    """
    once = tables.distinct_rows(posts.where(F.col("owner_user_id").isNotNull()), ["dump_date", "site", "id"],
                                ["owner_user_id", "creation_date", "comment_count"])
    day = F.to_date("creation_date")
    return once.groupBy("dump_date", "site", F.col("owner_user_id").alias("id"), day.alias("day"), (
        F.col("creation_date") == day.cast("timestamp_ntz")).alias("at_midnight")).agg(
        F.count("*").alias("posts"),
        F.max(F.when(F.col("comment_count") > 0, F.col("creation_date"))).alias("last_at"))


def store(users: DataFrame, posts: DataFrame, prefix: str, dump=None, buckets: int | None = None) -> None:
    """Store a dump as the tables ``<prefix>_users`` and ``<prefix>_days``; storing it again replaces it.

    By default there are as many buckets as shuffle partitions.
    """
    n = buckets or int(users.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    d = tables.dump_value(dump, posts)
    write_bucketed(tables.dump_users(users, posts, d), f"{prefix}_users", ["site", "id"], n, "dump_date")
    write_bucketed(owner_days(tables.in_dump(posts, d)), f"{prefix}_days", ["site", "id"], n, "dump_date")


def holds(spark: SparkSession, prefix: str, dump) -> bool:
    """Whether a dump is stored. Its counts are written last, so they tell."""
    name = f"{prefix}_days"
    return spark.catalog.tableExists(name) and not spark.table(name).where(
        F.col("dump_date") == F.lit(str(dump)).cast("date")).isEmpty()


def report(spark: SparkSession, prefix: str, dump=None, until=None, days: int = 120) -> DataFrame:
    """Every user of a stored dump, by default the newest, with the three activity metrics.

    The recent window is the ``days`` up to the end of the date ``until``, by
    default the dump's.
    """
    users, counts = spark.table(f"{prefix}_users"), spark.table(f"{prefix}_days")
    d = tables.dump_value(dump, users)
    last_day = d if until is None else F.lit(str(until)).cast("date")
    edge = F.date_sub(last_day, days - 1)
    recent = (F.col("day") > edge) | ((F.col("day") == edge) & ~F.col("at_midnight"))
    per_user = tables.in_dump(counts, d).groupBy("site", "id").agg(
        F.sum("posts").alias("total"), F.max("last_at").alias("last_at"),
        F.sum(F.when(recent, F.col("posts"))).alias("recent"))
    chosen = tables.in_dump(users, d)
    return chosen.join(per_user, ["site", "id"], "left").select(
        *chosen.columns, F.coalesce("total", F.lit(0)).alias(TOTAL), F.col("last_at").alias(LAST),
        F.coalesce("recent", F.lit(0)).alias(recent_column(days)))
