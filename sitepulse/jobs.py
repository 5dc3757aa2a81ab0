"""Runnable jobs: each reads the dump tables below ``root`` and returns a DataFrame.

Every function here takes ``(spark, root)`` plus keyword options with the
defaults a scheduled run uses: the newest dump, ``as_of`` at the end of that
dump date, a 120-day window. Jobs that write (a database, a catalog table, a
stream target) put their output below the session's ``spark.checkpoint.dir``
unless told otherwise, and return what they wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.operators import aggregates, approx, joins
from sitepulse.operators import posts as post_ops
from sitepulse.plans import (activity, analytics, community, landing, prediction, quality,
                             routing, similarity, snapshots, staging, stored_activity, tags)
from sitepulse.session import run_folder
from sitepulse.sinks import catalog, jdbc, messages
from sitepulse.sources import archives, dump_xml, site_folders, tables
from sitepulse.sources.tables import load
from sitepulse.streaming import jobs as streams
from sitepulse.streaming import live, received


def _up(spark: SparkSession, root: str):
    return load(spark, root, "users"), load(spark, root, "posts")


def local_database_url(name: str | None = None) -> str:
    """An in-process Derby database, for trial runs without a database server."""
    return f"jdbc:derby:memory:{name or 'sitepulse_' + uuid.uuid4().hex[:10]};create=true"


def _trial_database(spark: SparkSession) -> str | None:
    """An in-process database if Spark runs in one process; executors elsewhere wouldn't share it."""
    return local_database_url() if spark.sparkContext._jsc.sc().isLocal() else None


# ---------------------------------------------------------------- flagship

def user_activity(spark: SparkSession, root: str, dump=None, as_of=None, days: int = 120,
                  url: str | None = None, table: str = "USER_ACTIVITY", mode: str = "append",
                  user: str | None = None, password: str | None = None,
                  driver: str | None = None) -> DataFrame:
    """Every user of a dump with total posts, last commented post and recent posts.

    With a JDBC ``url`` the result is also written to ``table`` (appended by
    default, created when absent) and the stored rows are returned.
    """
    users, posts = _up(spark, root)
    result = activity.user_activity(users, posts, dump, as_of, days)
    if url is None:
        return result
    jdbc.write_jdbc(result, url, table, mode, user, password, driver)
    return jdbc.read_jdbc(spark, url, table, result.schema, user, password, driver)


def user_activity_spark_compat(spark: SparkSession, root: str, dump=None, as_of=None,
                               days: int = 120) -> DataFrame:
    """The activity report with legacy SQL semantics (null counts, midnight cutoff)."""
    users, posts = _up(spark, root)
    return activity.user_activity_spark_compat(users, posts, dump, as_of, days)


def user_activity_pandas_compat(spark: SparkSession, root: str, dump=None, as_of=None,
                                days: int = 120) -> DataFrame:
    """The activity report with legacy per-user-loop semantics (last post in id order)."""
    users, posts = _up(spark, root)
    return activity.user_activity_pandas_compat(users, posts, dump, as_of, days)


def user_activity_to_database(spark: SparkSession, root: str, url: str | None = None,
                              table: str = "USER_ACTIVITY", user: str | None = None,
                              password: str | None = None, driver: str | None = None,
                              mode: str = "append", dump=None, as_of=None,
                              days: int = 120) -> DataFrame:
    """Append the flagship to a database table (created when absent); return its rows."""
    users, posts = _up(spark, root)
    result = activity.user_activity(users, posts, dump, as_of, days)
    url = url or local_database_url()
    jdbc.write_jdbc(result, url, table, mode, user, password, driver)
    return jdbc.read_jdbc(spark, url, table, result.schema, user, password, driver)


def site_user_activity(spark: SparkSession, root: str,
                       archive_url: str = "https://dumps.example/qa-dumps/cooking.example.7z",
                       url: str | None = None, table: str = "SITE_USER_ACTIVITY",
                       dump=None, as_of=None, days: int = 120, user: str | None = None,
                       password: str | None = None, driver: str | None = None) -> DataFrame:
    """The flagship for the site an archive URL names, appended to a database table."""
    users, posts = _up(spark, root)
    result = activity.site_user_activity(users, posts, archive_url, dump, as_of, days)
    url = url or local_database_url()
    jdbc.write_jdbc(result, url, table, "append", user, password, driver)
    return jdbc.read_jdbc(spark, url, table, result.schema, user, password, driver)


def user_activity_to_catalog(spark: SparkSession, root: str, database: str = "sitepulse",
                             table: str | None = None, location: str | None = None,
                             dump=None, as_of=None, days: int = 120) -> DataFrame:
    """Append the flagship to a catalog table in ``database``; return the table."""
    users, posts = _up(spark, root)
    result = activity.user_activity(users, posts, dump, as_of, days)
    catalog.ensure_database(spark, database, location or run_folder(spark, "catalog"))
    name = f"`{database}`.`{table or 'user_activity_' + uuid.uuid4().hex[:8]}`"
    catalog.write_table(result, name)
    return spark.table(name)


def user_activity_from_counts(spark: SparkSession, root: str, database: str = "sitepulse",
                              prefix: str | None = None, location: str | None = None, dump=None,
                              until=None, days: int = 120, buckets: int | None = None) -> DataFrame:
    """The activity report from daily counts that are stored once and serve any window.

    A dump that the tables ``<prefix>_users`` and ``<prefix>_days`` of
    ``database`` don't hold yet is counted first. Name a ``prefix`` to keep
    the tables between runs.
    """
    users, posts = _up(spark, root)
    catalog.ensure_database(spark, database, location or run_folder(spark, "catalog"))
    name = f"{database}.{prefix or 'activity_' + uuid.uuid4().hex[:8]}"
    wanted = dump or posts.agg(F.max("dump_date")).first()[0]
    if not stored_activity.holds(spark, name, wanted):
        stored_activity.store(users, posts, name, wanted, buckets)
    return stored_activity.report(spark, name, wanted, until, days)


def user_activity_messages(spark: SparkSession, root: str, dump=None, as_of=None, days: int = 120,
                           servers: str | None = None, topic: str = messages.DEFAULT_TOPIC) -> DataFrame:
    """The flagship as key/value records, published to ``topic`` if ``servers`` are given."""
    users, posts = _up(spark, root)
    records = activity.user_activity_messages(activity.user_activity(users, posts, dump, as_of, days))
    if servers:
        messages.publish(records, servers, topic)
    return records


# --------------------------------------------------------------- operators

def clean_posts(spark: SparkSession, root: str, dump=None) -> DataFrame:
    """Distinct owned posts of a dump with HTML tags stripped from bodies."""
    return post_ops.clean_posts(load(spark, root, "posts"), dump)


def drop_ownerless(spark: SparkSession, root: str, dump=None) -> DataFrame:
    """Distinct posts of a dump that have an owner."""
    return post_ops.drop_ownerless(load(spark, root, "posts"), dump)


def commented_posts(spark: SparkSession, root: str, dump=None) -> DataFrame:
    """Distinct posts of a dump with comment_count > 0."""
    return post_ops.commented_posts(load(spark, root, "posts"), dump)


def recent_posts(spark: SparkSession, root: str, dump=None, as_of=None, days: int = 120,
                 cutoff: str = "exact") -> DataFrame:
    """Distinct posts of a dump created after the recent-window cutoff."""
    return post_ops.recent_posts(load(spark, root, "posts"), dump, as_of, days, cutoff)


def posts_of_user(spark: SparkSession, root: str, site: str | None = None,
                  user_id: int = -1, dump=None, filter: str = "all", as_of=None,
                  days: int = 120, cutoff: str = "exact") -> DataFrame:
    """Posts of one user of one site (by default user -1 of the first listed site)."""
    posts = load(spark, root, "posts")
    if site is None:
        site = load(spark, root, "sites").select(F.min("site")).scalar()
    return post_ops.posts_of_user(posts, site, user_id, dump, filter, as_of, days, cutoff)


def strip_tags(spark: SparkSession, root: str) -> DataFrame:
    """Tag-stripped body of every distinct post row."""
    return post_ops.body_text(load(spark, root, "posts"))


def posts_with_users(spark: SparkSession, root: str, dump=None) -> DataFrame:
    """Posts joined to their owning users."""
    users, posts = _up(spark, root)
    return joins.posts_with_users(posts, users, dump)


def recent_posts_with_users(spark: SparkSession, root: str, dump=None, as_of=None,
                            days: int = 120, cutoff: str = "exact") -> DataFrame:
    """Recent posts joined to their owning users."""
    users, posts = _up(spark, root)
    return joins.recent_posts_with_users(posts, users, dump, as_of, days, cutoff)


def total_posts(spark: SparkSession, root: str, dump=None) -> DataFrame:
    """Distinct posts per owner."""
    return aggregates.total_posts(load(spark, root, "posts"), dump)


def recent_post_count(spark: SparkSession, root: str, dump=None, as_of=None, days: int = 120,
                      cutoff: str = "exact") -> DataFrame:
    """Recent posts per owner."""
    return aggregates.recent_post_count(load(spark, root, "posts"), dump, as_of, days, cutoff)


def last_commented_date(spark: SparkSession, root: str, dump=None) -> DataFrame:
    """Latest commented post date per owner."""
    return aggregates.last_commented_date(load(spark, root, "posts"), dump)


def last_commented_in_order(spark: SparkSession, root: str, dump=None) -> DataFrame:
    """Date of the commented post with the greatest id per owner."""
    return aggregates.last_commented_in_order(load(spark, root, "posts"), dump)


def latest_post_per_owner(spark: SparkSession, root: str, dump=None) -> DataFrame:
    """Newest commented post of each owner, as a row."""
    return aggregates.latest_post_per_owner(load(spark, root, "posts"), dump)


# --------------------------------------------------------------- analytics

def site_summary(spark: SparkSession, root: str, dump=None) -> DataFrame:
    """One overview row per site."""
    t = {n: load(spark, root, n) for n in ("sites", "users", "posts", "comments", "votes")}
    return analytics.site_summary(t["sites"], t["users"], t["posts"], t["comments"], t["votes"], dump)


def monthly_posts_per_site(spark: SparkSession, root: str, dump=None) -> DataFrame:
    """Monthly questions, answers and posters per site."""
    return analytics.monthly_posts_per_site(load(spark, root, "posts"), dump)


def top_posters_per_site(spark: SparkSession, root: str, dump=None, k: int = 10) -> DataFrame:
    """The k most prolific owners per site."""
    return analytics.top_posters_per_site(load(spark, root, "posts"), dump, k)


def answer_response_time(spark: SparkSession, root: str, dump=None) -> DataFrame:
    """First answer time per question."""
    return analytics.answer_response_time(load(spark, root, "posts"), dump)


def unanswered_questions(spark: SparkSession, root: str, dump=None) -> DataFrame:
    """Open questions without any answer."""
    return analytics.unanswered_questions(load(spark, root, "posts"), dump)


def accepted_answer_rate(spark: SparkSession, root: str, dump=None) -> DataFrame:
    """Accepted-answer share per site and year."""
    return analytics.accepted_answer_rate(load(spark, root, "posts"), dump)


def reputation_rank(spark: SparkSession, root: str, dump=None) -> DataFrame:
    """Dense reputation rank per site."""
    users, posts = _up(spark, root)
    return analytics.reputation_rank(users, posts, dump)


def signup_to_first_post(spark: SparkSession, root: str, dump=None) -> DataFrame:
    """Days from sign-up to first post per user."""
    users, posts = _up(spark, root)
    return analytics.signup_to_first_post(users, posts, dump)


def signup_cohort_retention(spark: SparkSession, root: str, dump=None) -> DataFrame:
    """Monthly sign-up cohorts and their activity in later months."""
    users, posts = _up(spark, root)
    return analytics.signup_cohort_retention(users, posts, load(spark, root, "comments"), dump)


def user_posting_sessions(spark: SparkSession, root: str, dump=None, gap_minutes: int = 30) -> DataFrame:
    """Posting sessions per owner."""
    return analytics.user_posting_sessions(load(spark, root, "posts"), dump, gap_minutes)


def cross_site_accounts(spark: SparkSession, root: str, dump=None) -> DataFrame:
    """Accounts with users on two or more sites."""
    users, posts = _up(spark, root)
    return analytics.cross_site_accounts(users, posts, dump)


def bounty_summary(spark: SparkSession, root: str) -> DataFrame:
    """Bounties offered and awarded per site and month."""
    return analytics.bounty_summary(load(spark, root, "votes"))


def post_vote_summary(spark: SparkSession, root: str, dump=None) -> DataFrame:
    """Vote totals per post next to its stored score."""
    return analytics.post_vote_summary(load(spark, root, "votes"), load(spark, root, "posts"), dump)


def comment_mentions(spark: SparkSession, root: str) -> DataFrame:
    """@name mentions per site."""
    return analytics.comment_mentions(load(spark, root, "comments"))


def exact_duplicate_titles(spark: SparkSession, root: str, dump=None) -> DataFrame:
    """Questions sharing a normalised title with another question of the site."""
    return analytics.exact_duplicate_titles(load(spark, root, "posts"), dump)


def rolling_7day_posts(spark: SparkSession, root: str, dump=None) -> DataFrame:
    """Daily and trailing seven-day post counts per site."""
    return analytics.rolling_7day_posts(load(spark, root, "posts"), dump)


# -------------------------------------------------------------------- tags

def tag_counts(spark: SparkSession, root: str, dump=None) -> DataFrame:
    """Questions per tag and site."""
    return tags.tag_counts(load(spark, root, "posts"), dump)


def tag_pairs(spark: SparkSession, root: str, dump=None) -> DataFrame:
    """Tag co-occurrence per site."""
    return tags.tag_pairs(load(spark, root, "posts"), dump)


def top_tags_per_year(spark: SparkSession, root: str, dump=None, k: int = 5) -> DataFrame:
    """The most used tags per site and year."""
    return tags.top_tags_per_year(load(spark, root, "posts"), dump, k)


def tag_experts(spark: SparkSession, root: str, dump=None, k: int = 10) -> DataFrame:
    """Users whose answers earned the most, per site and tag."""
    return tags.tag_experts(load(spark, root, "posts"), dump, k)


def ask_active_experts(spark: SparkSession, root: str, dump=None, days: int = 120, k: int = 5) -> DataFrame:
    """Recently active users to ask about each unanswered question."""
    users, posts = _up(spark, root)
    return routing.ask_active_experts(users, posts, dump, days, k)


def closed_question_rate(spark: SparkSession, root: str, dump=None) -> DataFrame:
    """Closed share of questions per site and tag."""
    return tags.closed_question_rate(load(spark, root, "posts"), dump)


def approx_top_tags(spark: SparkSession, root: str, dump=None) -> DataFrame:
    """Network-wide heavy-hitter tags."""
    return tags.approx_top_tags(load(spark, root, "posts"), dump)


# ----------------------------------------------------------------- sketches

def approx_distinct_commenters(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct commenters per site and month."""
    return approx.approx_distinct_commenters(load(spark, root, "comments"))


def approx_score_quantiles(spark: SparkSession, root: str, dump=None) -> DataFrame:
    """Approximate score percentiles per site and post type."""
    return approx.approx_score_quantiles(load(spark, root, "posts"), dump)


# ----------------------------------------------------------------- quality

def integrity_report(spark: SparkSession, root: str, dump=None, out: str | None = None,
                     limits: dict[str, int] | None = None) -> DataFrame:
    """Write the integrity report table, fail on exceeded limits, return the table."""
    t = {n: load(spark, root, n) for n in ("users", "posts", "comments", "votes")}
    report = quality.integrity_report(t["users"], t["posts"], t["comments"], t["votes"], dump)
    out = out or run_folder(spark, "integrity_report")
    report.write.mode("overwrite").parquet(out)
    written = spark.read.parquet(out)
    quality.enforce_limits(written, limits or {})
    return written


def comment_count_reconciliation(spark: SparkSession, root: str, dump=None) -> DataFrame:
    """Posts whose stored comment count disagrees with the comments present."""
    return quality.comment_count_reconciliation(load(spark, root, "posts"),
                                                load(spark, root, "comments"), dump)


def answer_count_reconciliation(spark: SparkSession, root: str, dump=None) -> DataFrame:
    """Questions whose stored answer count disagrees with the answers present."""
    return quality.answer_count_reconciliation(load(spark, root, "posts"), dump)


# ------------------------------------------------------------ landed files

def _landed_table(spark: SparkSession, root: str, file_name: str, out: str | None,
                  source: str = "dump_lines") -> DataFrame:
    lines = load(spark, root, source)
    out = out or run_folder(spark, "landed_" + file_name.split(".")[0].lower())
    landing.load_landed_table(lines, file_name, out)
    return landing.landed_rows(spark, out, file_name)


def parse_dump_posts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed posts of landed Posts.xml lines, written partitioned by site."""
    return _landed_table(spark, root, "Posts.xml", out)


def parse_dump_users(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed users of landed Users.xml lines, written partitioned by site."""
    return _landed_table(spark, root, "Users.xml", out)


def parse_dump_comments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed comments of landed Comments.xml lines, written partitioned by site."""
    return _landed_table(spark, root, "Comments.xml", out)


def load_landed_votes(spark: SparkSession, root: str, url: str | None = None, table: str = "LANDED_VOTES",
                      user: str | None = None, password: str | None = None,
                      driver: str | None = None, out: str | None = None) -> DataFrame:
    """Append landed Votes.xml rows to a database table; malformed lines go to quarantine.

    Returns the rows that this run loaded. Without ``url`` the database is an
    in-process one if Spark runs in one process, and none otherwise.
    """
    votes = _landed_table(spark, root, "Votes.xml", out, "vote_lines")
    url = url or _trial_database(spark)
    if url:
        jdbc.write_jdbc(votes, url, table, "append", user, password, driver)
    return votes


def quarantine_bad_dump_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every malformed landed line to the quarantine table; return it."""
    out = out or run_folder(spark, "quarantine")
    dump_xml.quarantine(load(spark, root, "dump_lines")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def landed_dump_user_activity(spark: SparkSession, root: str, url: str | None = None,
                              table: str = "LANDED_USER_ACTIVITY", as_of=None, days: int = 120,
                              user: str | None = None, password: str | None = None,
                              driver: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Activity per landed user, appended to a database table; return its rows.

    Malformed lines are written to the ``quarantine`` folder.
    """
    lines = load(spark, root, "dump_lines")
    dump_xml.quarantine(lines).write.mode("overwrite").parquet(quarantine or run_folder(spark, "quarantine"))
    result = landing.landed_user_activity(lines, as_of, days)
    url = url or local_database_url()
    jdbc.write_jdbc(result, url, table, "append", user, password, driver)
    return jdbc.read_jdbc(spark, url, table, result.schema, user, password, driver)


def load_site_folders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write a typed table for each kind of XML file in landed site folders; return the columns found."""
    records = site_folders.records_in_lines(load(spark, root, "folder_lines"))
    return site_folders.load_site_folders(records, out or run_folder(spark, "site_folders"))


# ----------------------------------------------------------------- staging

def listing_links(spark: SparkSession, root: str) -> DataFrame:
    """File entries of every fetched listing page."""
    return staging.listing_links(load(spark, root, "listing_pages"))


def archive_filter(spark: SparkSession, root: str) -> DataFrame:
    """Listed site archives."""
    return staging.archive_filter(load(spark, root, "listing_pages"))


def site_from_url(spark: SparkSession, root: str) -> DataFrame:
    """Site named by each staging-log URL."""
    return staging.site_from_url(load(spark, root, "staging_log"))


def member_filter(spark: SparkSession, root: str) -> DataFrame:
    """Archive members to extract, by exact name and by the loose prefix rule."""
    return staging.member_filter(load(spark, root, "archive_members"))


def new_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archives of the latest listing not yet staged."""
    return staging.new_archives(load(spark, root, "listing_pages"), load(spark, root, "staging_log"))


def archive_sizes_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Listed archive sizes and staging progress per site."""
    return staging.archive_sizes_by_site(load(spark, root, "listing_pages"), load(spark, root, "staging_log"))


def staging_status(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of past staging attempts per archive."""
    return staging.staging_status(load(spark, root, "staging_log"))


def stage_sites(spark: SparkSession, root: str, dest: str | None = None, execute: bool = True,
                connections: int = 16, timeout: float = 30.0) -> DataFrame:
    """Plan staging (wanted members of archives not yet staged) and run it.

    The run downloads each planned archive, extracts its members under one
    folder per site and appends every attempt to a staging log next to them,
    which later runs into the same ``dest`` heed. Returns the plan.
    """
    dest = dest or run_folder(spark, "staged")
    plan = staging.stage_plan(load(spark, root, "listing_pages"),
                              _attempts(spark, load(spark, root, "staging_log"), dest),
                              load(spark, root, "archive_members"))
    if execute:
        staging.run_staging(spark, plan, dest, f"{dest}/_staging_log", connections, timeout)
    return plan


def fetch_archives(spark: SparkSession, root: str, dest: str | None = None,
                   connections: int = 16, timeout: float = 30.0) -> DataFrame:
    """Download every archive still to be staged; one status row per URL."""
    manifest = staging.new_archives(load(spark, root, "listing_pages"), load(spark, root, "staging_log"))
    dest = dest or run_folder(spark, "archives")
    out = f"{dest}/_fetch_log"
    archives.fetch_archives(manifest, dest, connections, timeout).write.mode("append").parquet(out)
    return spark.read.parquet(out)


def extract_members(spark: SparkSession, root: str, archive_dir: str | None = None,
                    dest: str | None = None) -> DataFrame:
    """Extract wanted members of the downloaded archives of every listed archive file.

    Archives are looked up as ``<archive_dir>/<archive_file>``; one status row
    per archive member extracted (or per archive that failed).
    """
    files = (load(spark, root, "archive_members").select("archive_file").distinct()
             .where(staging.is_archive(staging.F.col("archive_file"))))
    archive_dir = archive_dir or run_folder(spark, "archives")
    dest = dest or run_folder(spark, "staged")
    fetched = files.select(staging.site_of(staging.F.col("archive_file")).alias("site"),
                           staging.F.col("archive_file").alias("url"),
                           staging.F.concat(staging.F.lit(archive_dir + "/"), "archive_file").alias("path"))
    return archives.extract_members(fetched, dest, staging.WANTED_MEMBERS, out=f"{dest}/_extract_log")


# ------------------------------------------------------ merges and loaders

def merge_post_snapshots(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge every dump of posts into one current posts table."""
    target = target or run_folder(spark, "current_posts")
    return snapshots.merge_post_snapshots(spark, load(spark, root, "posts"), target)


def upsert_user_activity(spark: SparkSession, root: str, target: str | None = None,
                         as_of=None, days: int = 120) -> DataFrame:
    """Keep one current activity row per user across dumps."""
    users, posts = _up(spark, root)
    target = target or run_folder(spark, "current_user_activity")
    return snapshots.upsert_user_activity(spark, users, posts, target, as_of, days)


# Reference SQL (DuckDB dialect) for the rows the loader writes per table and site.
LOAD_COMMENTS_VOTES_SQL = """
SELECT 'comments', site, count(DISTINCT id) FROM comments GROUP BY site
UNION ALL SELECT 'votes', site, count(*) FROM votes GROUP BY site
"""


def user_activity_by_dump(spark: SparkSession, root: str, days: int = 120) -> DataFrame:
    """The activity report for every dump in one pass."""
    users, posts = _up(spark, root)
    return snapshots.user_activity_by_dump(users, posts, days)


def dump_changes(spark: SparkSession, root: str) -> DataFrame:
    """Posts new, changed, deleted and unchanged per site since the previous dump."""
    return snapshots.dump_changes(load(spark, root, "posts"))


def user_activity_changes(spark: SparkSession, root: str, days: int = 120, url: str | None = None,
                          table: str = "USER_ACTIVITY_CHANGES", servers: str | None = None,
                          topic: str = messages.DEFAULT_TOPIC, user: str | None = None,
                          password: str | None = None, driver: str | None = None) -> DataFrame:
    """Users whose activity row each full monthly dump adds, changes or removes.

    The changes are merged into a database table, by default an in-process one
    if Spark runs in one process, where a rerun changes nothing. With
    ``servers`` they are also published to ``topic``.
    """
    changes = snapshots.user_activity_changes(load(spark, root, "monthly_users"), load(spark, root, "monthly_posts"), days)
    changes = changes.select("dump_date", "site", "id", "change", "reputation", "creation_date", "display_name",
                             *changes.columns[-3:])
    url = url or _trial_database(spark)
    if url:
        jdbc.merge_jdbc(changes, url, table, ["dump_date", "site", "id"], ["dump_date"], "site VARCHAR(255)",
                        user, password, driver)
    if servers:
        messages.publish(activity.user_activity_messages(changes), servers, topic)
    return changes


def load_comments_votes(spark: SparkSession, root: str, url: str | None = None,
                        user: str | None = None, password: str | None = None,
                        driver: str | None = None, mode: str = "append") -> DataFrame:
    """Write comments (repeats once) and votes to the database the users result goes to.

    Returns the rows that this run wrote per table and site.
    """
    url = url or local_database_url()
    written = []
    for name, df in (("comments", load(spark, root, "comments").dropDuplicates(["site", "id"])),
                     ("votes", load(spark, root, "votes"))):
        table = name.upper()
        jdbc.write_jdbc(df, url, table, mode, user, password, driver)
        written.append(df.groupBy("site").count().select(
            F.lit(name).alias("table_name"), "site", F.col("count").alias("rows_written")))
    return written[0].unionByName(written[1])


# --------------------------------------------------------------- streaming

def _stream(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    return streams.read_table_stream(spark, root, name, load(spark, root, name).schema, files_per_trigger)


def _newest_dump_and_end(spark: SparkSession, root: str):
    import datetime as dt
    newest = load(spark, root, "posts").agg(F.max("dump_date")).first()[0]
    return newest, dt.datetime.combine(newest + dt.timedelta(days=1), dt.time())


def stream_user_activity(spark: SparkSession, root: str, work: str | None = None,
                         days: int = 120, url: str | None = None,
                         table: str = "USER_ACTIVITY_UPDATES", user: str | None = None,
                         password: str | None = None, driver: str | None = None) -> DataFrame:
    """The activity report kept current by a checkpointed stream over arriving posts.

    Each micro-batch's changed owners are also appended to a database table, by
    default an in-process one if Spark runs in one process.
    """
    dump, as_of = _newest_dump_and_end(spark, root)
    work = work or run_folder(spark, "stream_user_activity")
    url = url or _trial_database(spark)
    deliver = streams.jdbc_delivery(url, table, user=user, password=password, driver=driver) if url else None
    q = streams.start_user_activity(_stream(spark, root, "posts"), dump, as_of,
                                    f"{work}/owners", f"{work}/checkpoint", days, deliver=deliver)
    streams.wait(q)
    return streams.user_activity_view(spark, load(spark, root, "users"), dump, f"{work}/owners", days)


def stream_recent_activity_live(spark: SparkSession, root: str, work: str | None = None,
                                days: int = 120, now=None) -> DataFrame:
    """Activity whose recent window moves with the clock, over streamed posts."""
    work = work or run_folder(spark, "stream_live")
    dump, _ = _newest_dump_and_end(spark, root)
    streams.wait(live.start_owner_days(_stream(spark, root, "posts"), work, f"{work}/checkpoint", dump))
    return live.live_activity(spark, tables.dump_users(*_up(spark, root)), work, days, now)


def stream_active_users(spark: SparkSession, root: str, work: str | None = None, days: int = 120) -> DataFrame:
    """Users active, newly active and lapsed per site and day, over streamed posts."""
    work = work or run_folder(spark, "stream_active")
    dump, _ = _newest_dump_and_end(spark, root)
    streams.wait(live.start_owner_days(_stream(spark, root, "posts"), work, f"{work}/checkpoint", dump))
    return live.active_users_by_day(live.owner_days(spark, work), tables.dump_users(*_up(spark, root)), F.lit(dump), days)


def stream_posts_per_site_hour(spark: SparkSession, root: str, work: str | None = None,
                               as_of=None) -> DataFrame:
    """Distinct new questions and answers per site and hour, from streamed posts."""
    if as_of is None:
        as_of = _newest_dump_and_end(spark, root)[1]
    work = work or run_folder(spark, "stream_hourly")
    streams.wait(*streams.start_posts_per_hour(_stream(spark, root, "posts"), as_of, f"{work}/hourly",
                                               f"{work}/future", f"{work}/checkpoint"))
    return streams.current_groups(spark, f"{work}/hourly", ["site", "hour_start"]).select(
        "site", "hour_start", "questions", "answers")


def stream_dedup_posts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Each post snapshot once in a clean table, loaded by a checkpointed stream."""
    work = work or run_folder(spark, "stream_dedup")
    streams.wait(streams.start_dedup_posts(_stream(spark, root, "posts"), f"{work}/posts",
                                           f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/posts")


def stream_landed_posts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Typed posts from streamed landed lines, exactly once across restarts."""
    work = work or run_folder(spark, "stream_landed")
    streams.wait(*streams.start_landed_posts(_stream(spark, root, "dump_lines"), f"{work}/posts",
                                             f"{work}/quarantine", f"{work}/checkpoint"))
    names = [f[0] for f in dump_xml.POSTS]
    typed = spark.read.parquet(f"{work}/posts")
    return typed.select(typed["site"].cast("string").alias("site"), "file_path", *names)


def stream_user_comment_counts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Distinct comments and latest comment time per user, from streamed comments."""
    work = work or run_folder(spark, "stream_comments")
    streams.wait(streams.start_user_comment_counts(_stream(spark, root, "comments"),
                                                   f"{work}/counts", f"{work}/checkpoint"))
    return streams.current_groups(spark, f"{work}/counts", ["site", "user_id"]).select(
        "site", "user_id", "comments", "last_comment_at")


def load_activity_messages(spark: SparkSession, root: str, work: str | None = None, url: str | None = None,
                           table: str = "USERS", user: str | None = None, password: str | None = None,
                           driver: str | None = None) -> DataFrame:
    """Users as the newest valid activity message of each describes them, kept current by a stream.

    The users are also merged into a database table: by default an in-process
    one if Spark runs in one process, else only where ``url`` names one.
    """
    work = work or run_folder(spark, "activity_messages")
    url = url or _trial_database(spark)
    streams.wait(received.start_activity_messages(
        _stream(spark, root, "activity_messages"), f"{work}/users", f"{work}/quarantine", f"{work}/checkpoint", url, table,
        user=user, password=password, driver=driver))
    return received.received_users(spark, f"{work}/users")


# ------------------------------------------------- graphs, similarity, models

def reply_graph_components(spark: SparkSession, root: str, dump=None) -> DataFrame:
    """Communities of users linked by answering each other."""
    return community.reply_graph_components(load(spark, root, "posts"), dump)


def user_reply_rank(spark: SparkSession, root: str, dump=None) -> DataFrame:
    """PageRank of users over who answers whose questions."""
    return community.user_reply_rank(load(spark, root, "posts"), dump)


def near_duplicate_titles(spark: SparkSession, root: str, dump=None) -> DataFrame:
    """Question pairs with highly similar title word sets."""
    return similarity.near_duplicate_titles(load(spark, root, "posts"), dump)


def close_prediction(spark: SparkSession, root: str, model_dir: str | None = None,
                     dump=None) -> DataFrame:
    """Closing probability of held-out questions; model and test AUC saved."""
    users, posts = _up(spark, root)
    model_dir = model_dir or run_folder(spark, "close_model")
    return prediction.close_prediction(spark, users, posts, model_dir, dump)


def answer_acceptance_prediction(spark: SparkSession, root: str, model_dir: str | None = None,
                                 dump=None) -> DataFrame:
    """Acceptance probability of held-out answers; model and test AUC saved."""
    users, posts = _up(spark, root)
    model_dir = model_dir or run_folder(spark, "accept_model")
    return prediction.answer_acceptance_prediction(spark, users, posts, model_dir, dump)


def user_return_prediction(spark: SparkSession, root: str, model_dir: str | None = None,
                           dump=None, days: int = 120) -> DataFrame:
    """Probability that each held-out user posts again; model and test AUC saved."""
    users, posts = _up(spark, root)
    return prediction.user_return_prediction(spark, users, posts, load(spark, root, "comments"),
                                             model_dir or run_folder(spark, "return_model"), dump, days)


def archive_to_database(spark: SparkSession, root: str, dest: str | None = None,
                        url: str | None = None, table: str = "USER_ACTIVITY",
                        connections: int = 16, timeout: float = 30.0, user: str | None = None,
                        password: str | None = None, driver: str | None = None) -> DataFrame:
    """Whole run: stage new archives, read the staged XML, compute activity, append to the database.

    Sites that failed to stage contribute nothing. Returns the rows written.
    """
    dest = dest or run_folder(spark, "staged")
    result = staging_user_activity(spark, load(spark, root, "listing_pages"),
                                   load(spark, root, "staging_log"),
                                   load(spark, root, "archive_members"), dest, connections, timeout)
    url = url or local_database_url()
    jdbc.write_jdbc(result, url, table, "append", user, password, driver)
    return jdbc.read_jdbc(spark, url, table, result.schema, user, password, driver)


def staging_user_activity(spark: SparkSession, pages: DataFrame, staging_log: DataFrame,
                          members: DataFrame, dest: str, connections: int = 16,
                          timeout: float = 30.0, as_of=None) -> DataFrame:
    """Stage what the listing offers, then compute user activity from the staged files.

    Staged members are read as landed lines from ``<dest>/<site>/*.xml``.
    ``as_of`` defaults to the time of the run.
    """
    plan = staging.stage_plan(pages, _attempts(spark, staging_log, dest), members)
    staging.run_staging(spark, plan, dest, f"{dest}/_staging_log", connections, timeout)
    lines = dump_xml.read_landed_lines(spark, f"{dest}/*/*.xml") if _exists(spark, f"{dest}/*/*.xml") else \
        spark.createDataFrame([], "file_path string, line_no bigint, line string, site string")
    return landing.landed_user_activity(lines, F.localtimestamp() if as_of is None else as_of)


def _attempts(spark: SparkSession, staging_log: DataFrame, dest: str) -> DataFrame:
    """The given staging log with the attempts that earlier runs into ``dest`` logged."""
    own = f"{dest}/_staging_log"
    if not _exists(spark, f"{own}/part-*"):
        return staging_log
    return staging_log.unionByName(spark.read.parquet(own).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in staging_log.schema]))


def _exists(spark: SparkSession, pattern: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(path)
    return found is not None and len(found) > 0
