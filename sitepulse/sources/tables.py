"""Typed dump tables stored as Parquet, and selection of one dump.

Each table is one Parquet dataset below a root folder (``<root>/<name>.parquet``).
At scale, ``posts`` and ``users`` are best written partitioned by
``dump_date`` (and ``site``): the dump filter below then prunes whole
folders, and the newest-dump lookup becomes a scalar subquery that Spark
runs once and pushes into the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The dump tables and the columns every job may need from them.
TABLES = ("sites", "users", "posts", "comments", "votes", "dump_lines",
          "listing_pages", "archive_members", "staging_log", "vote_lines",
          "activity_messages", "folder_lines", "monthly_users", "monthly_posts")


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a dump folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def newest_dump(posts: DataFrame) -> Column:
    """The newest ``dump_date`` in ``posts``, as a lazy scalar subquery."""
    return posts.select(F.max("dump_date")).scalar()


def dump_value(dump, posts: DataFrame) -> Column:
    """A column holding the chosen dump: the given date or the newest one."""
    if isinstance(dump, Column):
        return dump
    if dump is None:
        return newest_dump(posts)
    if isinstance(dump, str):
        dump = dt.date.fromisoformat(dump)
    return F.lit(dump)


def in_dump(df: DataFrame, dump: Column) -> DataFrame:
    """Rows of ``df`` that belong to the chosen dump."""
    return df.where(F.col("dump_date") == dump)


def dump_end(dump: Column) -> Column:
    """The instant a dump closes: midnight after its date, as timestamp_ntz."""
    return F.date_add(dump, 1).cast("timestamp_ntz")


def timestamp_literal(value) -> Column:
    """A wall-clock instant as a ``timestamp_ntz`` literal, independent of any time zone.

    Accepts a Column (returned as is), a ``datetime`` or ISO-8601 text; the
    value goes through its ISO text, never through the local or session zone.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = dt.datetime.combine(value, dt.time()).isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def as_of_value(as_of, dump: Column) -> Column:
    """The reference instant of a job; defaults to the end of the dump date."""
    if as_of is None:
        return dump_end(dump)
    return timestamp_literal(as_of)


def distinct_rows(df: DataFrame, key: list[str], cols: list[str] | None = None) -> DataFrame:
    """Collapse exact repeats: one row per ``key`` over the selected columns.

    The tables promise that rows equal on their key are full copies, so a
    keyed de-duplication is exact and hashes only the key columns. Selecting
    the needed columns first keeps wide text columns out of the shuffle.
    """
    if cols is not None:
        wanted = list(dict.fromkeys(key + cols))
        df = df.select(*wanted)
    return df.dropDuplicates(key)


def dump_posts(posts: DataFrame, dump=None, cols: list[str] | None = None) -> DataFrame:
    """Distinct posts of one dump (newest by default)."""
    d = dump_value(dump, posts)
    return distinct_rows(in_dump(posts, d), ["site", "id"], cols)


def dump_users(users: DataFrame, posts: DataFrame, dump=None,
               cols: list[str] | None = None) -> DataFrame:
    """Distinct users of one dump; the default dump is the newest in posts."""
    d = dump_value(dump, posts)
    return distinct_rows(in_dump(users, d), ["site", "id"], cols)
