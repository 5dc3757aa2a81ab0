"""Site and user analytics over one dump.

Design rules used throughout:

* Exact repeats are collapsed on the table key before counting, hashing only
  the key and the few columns a report reads.
* Reports group with hash aggregation, which pre-aggregates in every task, so
  hot keys (user -1 owns a tenth of all posts) never reach one reducer whole.
* Hot owners are aggregated *before* they meet a join, and windows are only
  partitioned by keys whose groups stay small (a site's days, a site's
  distinct reputation values, an owner's month) or are cut by a top-k limit
  that Spark applies before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions.text import mentions, title_key
from sitepulse.functions.time import micros_between, month_start
from sitepulse.sources import tables
from sitepulse.session import cut_lineage


def _of_type(posts: DataFrame, d, post_type: int, cols: list[str]) -> DataFrame:
    # Repeats are exact copies, so the type filter may run before the
    # de-duplication: it reaches the Parquet scan and only that type is shuffled.
    mine = tables.in_dump(posts, d).where(F.col("post_type_id") == post_type)
    return tables.distinct_rows(mine, ["site", "id"], ["post_type_id"] + cols)


def _questions(posts: DataFrame, d, cols: list[str]) -> DataFrame:
    return _of_type(posts, d, 1, cols)


def _answers(posts: DataFrame, d, cols: list[str]) -> DataFrame:
    return _of_type(posts, d, 2, cols)


# ------------------------------------------------------------------ sites

def site_summary(sites: DataFrame, users: DataFrame, posts: DataFrame, comments: DataFrame,
                 votes: DataFrame, dump=None) -> DataFrame:
    """One overview row per site: users, questions, answers, comments, votes, posting span."""
    d = tables.dump_value(dump, posts)
    u = (tables.distinct_rows(tables.in_dump(users, d), ["site", "id"], [])
         .groupBy("site").agg(F.count(F.lit(1)).alias("users")))
    p = (tables.distinct_rows(tables.in_dump(posts, d), ["site", "id"],
                              ["post_type_id", "creation_date"])
         .groupBy("site").agg(
             F.count_if(F.col("post_type_id") == 1).alias("questions"),
             F.count_if(F.col("post_type_id") == 2).alias("answers"),
             F.min("creation_date").alias("first_post_at"),
             F.max("creation_date").alias("last_post_at")))
    c = (tables.distinct_rows(comments, ["site", "id"], [])
         .groupBy("site").agg(F.count(F.lit(1)).alias("comments")))
    v = votes.groupBy("site").agg(F.count(F.lit(1)).alias("votes"))
    out = (sites.select("site", "title").join(u, "site", "left").join(p, "site", "left")
           .join(c, "site", "left").join(v, "site", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "site", "title",
        *[F.coalesce(F.col(n), zero).alias(n) for n in ("users", "questions", "answers",
                                                        "comments", "votes")],
        "first_post_at", "last_post_at")


def monthly_posts_per_site(posts: DataFrame, dump=None) -> DataFrame:
    """Per site and month: new questions, new answers and distinct posting owners."""
    d = tables.dump_value(dump, posts)
    p = tables.distinct_rows(tables.in_dump(posts, d), ["site", "id"],
                             ["post_type_id", "owner_user_id", "creation_date"])
    per_owner = p.groupBy("site", month_start("creation_date").alias("month"), "owner_user_id").agg(
        F.count_if(F.col("post_type_id") == 1).alias("q"),
        F.count_if(F.col("post_type_id") == 2).alias("a"))
    return per_owner.groupBy("site", "month").agg(
        F.sum("q").alias("questions"), F.sum("a").alias("answers"),
        F.count("owner_user_id").alias("posters"))


def top_posters_per_site(posts: DataFrame, dump=None, k: int = 10) -> DataFrame:
    """The k owners with most posts per site; ties broken by the smaller owner id."""
    d = tables.dump_value(dump, posts)
    p = tables.distinct_rows(tables.in_dump(posts, d).where(F.col("owner_user_id").isNotNull()),
                             ["site", "id"], ["owner_user_id"])
    counts = p.groupBy("site", "owner_user_id").agg(F.count(F.lit(1)).alias("posts"))
    w = Window.partitionBy("site").orderBy(F.desc("posts"), F.asc("owner_user_id"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("site", F.col("rank").cast("int"), "owner_user_id", "posts")


# -------------------------------------------------------------- questions

def answer_response_time(posts: DataFrame, dump=None) -> DataFrame:
    """When each question got its first answer and how many milliseconds that took."""
    d = tables.dump_value(dump, posts)
    q = _questions(posts, d, ["creation_date"])
    first = (_answers(posts, d, ["parent_id", "creation_date"])
             .groupBy("site", F.col("parent_id").alias("id"))
             .agg(F.min("creation_date").alias("first_answer_at")))
    out = q.join(first, ["site", "id"], "left")
    return out.select(
        "site", F.col("id").alias("question_id"), F.col("creation_date").alias("created_at"),
        "first_answer_at",
        (micros_between("creation_date", "first_answer_at") / 1000).cast("bigint").alias("response_ms"))


def unanswered_questions(posts: DataFrame, dump=None) -> DataFrame:
    """Open questions that no answer of the dump points at, oldest first per site."""
    d = tables.dump_value(dump, posts)
    q = _questions(posts, d, ["creation_date", "closed_date", "title", "score"])
    answered = _answers(posts, d, ["parent_id"]).select("site", F.col("parent_id").alias("id"))
    open_q = q.where(F.col("closed_date").isNull()).join(answered, ["site", "id"], "left_anti")
    return (open_q.select("site", "id", "creation_date", "title", "score")
            .orderBy("site", "creation_date", "id"))


def accepted_answer_rate(posts: DataFrame, dump=None) -> DataFrame:
    """Share of questions with an accepted answer per site and year asked."""
    d = tables.dump_value(dump, posts)
    q = _questions(posts, d, ["creation_date", "accepted_answer_id"])
    g = q.groupBy("site", F.year("creation_date").alias("year")).agg(
        F.count(F.lit(1)).alias("questions"), F.count("accepted_answer_id").alias("accepted"))
    return g.withColumn("rate", F.col("accepted") / F.col("questions"))


# ------------------------------------------------------------------ users

def reputation_rank(users: DataFrame, posts: DataFrame, dump=None) -> DataFrame:
    """Dense rank of every user on their site by reputation, highest first.

    The window runs over each site's distinct reputation values, not over its
    users, so a site with millions of users still ranks in one small task; the
    ranks join back on ``(site, reputation)``.
    """
    d = tables.dump_value(dump, posts)
    u = tables.distinct_rows(tables.in_dump(users, d), ["site", "id"], ["reputation"])
    values = u.select("site", "reputation").distinct()
    w = Window.partitionBy("site").orderBy(F.desc_nulls_last("reputation"))
    ranks = values.withColumn("rank", F.dense_rank().over(w).cast("int"))
    return u.join(ranks, ["site", "reputation"]).select("site", "id", "reputation", "rank")


def signup_to_first_post(users: DataFrame, posts: DataFrame, dump=None) -> DataFrame:
    """First post time of each user and whole days since sign-up (floored)."""
    d = tables.dump_value(dump, posts)
    u = tables.distinct_rows(tables.in_dump(users, d), ["site", "id"], ["creation_date"])
    first = (tables.distinct_rows(tables.in_dump(posts, d).where(F.col("owner_user_id").isNotNull()),
                                  ["site", "id"], ["owner_user_id", "creation_date"])
             .groupBy("site", F.col("owner_user_id").alias("id"))
             .agg(F.min("creation_date").alias("first_post_at")))
    out = u.join(first, ["site", "id"], "left")
    micros = micros_between("creation_date", "first_post_at")
    return out.select("site", "id", "first_post_at",
                      F.floor(micros / F.lit(86_400_000_000)).cast("bigint").alias("days_to_first_post"))


def signup_cohort_retention(users: DataFrame, posts: DataFrame, comments: DataFrame,
                            dump=None) -> DataFrame:
    """Of the users who signed up in a month, how many were active N months later.

    Activity (owned posts of the dump, written comments) is first reduced to
    one row per user and month, so prolific users shrink before the join.
    """
    d = tables.dump_value(dump, posts)
    u = tables.distinct_rows(tables.in_dump(users, d), ["site", "id"], ["creation_date"])
    u = u.select("site", "id", F.col("creation_date").alias("signed_up"),
                 month_start("creation_date").alias("cohort_month"))
    p = (tables.distinct_rows(tables.in_dump(posts, d).where(F.col("owner_user_id").isNotNull()),
                              ["site", "id"], ["owner_user_id", "creation_date"])
         .select("site", F.col("owner_user_id").alias("user_id"), "creation_date"))
    c = (tables.distinct_rows(comments, ["site", "id"], ["user_id", "creation_date"])
         .where(F.col("user_id").isNotNull()).select("site", "user_id", "creation_date"))
    monthly = (p.unionByName(c)
               .groupBy("site", "user_id", month_start("creation_date").alias("month"))
               .agg(F.max("creation_date").alias("last_at")))
    active = (monthly.join(u, (monthly["site"] == u["site"]) & (monthly["user_id"] == u["id"]))
              .where(F.col("last_at") >= F.col("signed_up"))
              .select(u["site"], "cohort_month", "id",
                      F.months_between("month", "cohort_month").cast("int").alias("months_after")))
    counts = active.groupBy("site", "cohort_month", "months_after").agg(
        F.count(F.lit(1)).alias("active"))
    sizes = u.groupBy("site", "cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, ["site", "cohort_month"]).select(
        "site", "cohort_month", "months_after", "cohort_size", "active")


def user_posting_sessions(posts: DataFrame, dump=None, gap_minutes: int = 30) -> DataFrame:
    """Runs of an owner's posts separated by more than ``gap_minutes``.

    Posts are reduced to distinct (owner, time) rows and windowed per owner
    *and month*, so even the owner of a tenth of all posts is spread over many
    small tasks; each month's first post looks back to the previous active
    month, and a month without its own session start inherits the last start
    of earlier months, both through a per-owner table of one row per month.
    """
    d = tables.dump_value(dump, posts)
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))
    owner = ["site", "owner_user_id"]
    times = (tables.distinct_rows(tables.in_dump(posts, d).where(F.col("owner_user_id").isNotNull()),
                                  ["site", "id"], ["owner_user_id", "creation_date"])
             .groupBy(*owner, F.col("creation_date").alias("t")).agg(F.count(F.lit(1)).alias("n"))
             .withColumn("month", month_start("t")))
    months = times.groupBy(*owner, "month").agg(F.max("t").alias("month_last"))
    by_owner = Window.partitionBy(*owner).orderBy("month")
    months = months.withColumn("before_month", F.lag("month_last").over(by_owner))
    in_month = Window.partitionBy(*owner, "month").orderBy("t")
    flagged = (times.join(months.select(*owner, "month", "before_month"), owner + ["month"])
               .withColumn("prev", F.coalesce(F.lag("t").over(in_month), F.col("before_month")))
               .withColumn("is_start", F.col("prev").isNull() | (F.col("t") > F.col("prev") + gap)))
    starts = flagged.groupBy(*owner, "month").agg(
        F.max(F.when(F.col("is_start"), F.col("t"))).alias("month_start_last"))
    carry = starts.withColumn(
        "carried", F.max("month_start_last").over(by_owner.rowsBetween(Window.unboundedPreceding, -1)))
    running = in_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    assigned = (flagged.join(carry.select(*owner, "month", "carried"), owner + ["month"])
                .withColumn("session_start", F.coalesce(
                    F.max(F.when(F.col("is_start"), F.col("t"))).over(running), F.col("carried"))))
    return assigned.groupBy(*owner, "session_start").agg(
        F.max("t").alias("session_end"), F.sum("n").cast("bigint").alias("posts"))


def cross_site_accounts(users: DataFrame, posts: DataFrame, dump=None) -> DataFrame:
    """Network accounts whose users span two or more sites.

    The per-account site list is bounded by the number of sites in the network.
    """
    d = tables.dump_value(dump, posts)
    u = tables.distinct_rows(tables.in_dump(users, d), ["site", "id"], ["account_id", "reputation"])
    g = u.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.array_sort(F.collect_set("site")).alias("site_list"),
        F.sum("reputation").alias("total_reputation"))
    return (g.withColumn("sites", F.size("site_list").cast("bigint"))
            .where(F.col("sites") >= 2)
            .select("account_id", "sites", "site_list", "total_reputation"))


# --------------------------------------------------------- votes, comments

def bounty_summary(votes: DataFrame) -> DataFrame:
    """Bounties offered (type 8) and awarded (type 9) per site and month."""
    b = votes.where(F.col("vote_type_id").isin(8, 9))
    started, closed = F.col("vote_type_id") == 8, F.col("vote_type_id") == 9
    zero = F.lit(0).cast("bigint")
    return b.groupBy("site", month_start("creation_date").alias("month")).agg(
        F.count_if(started).alias("started"), F.count_if(closed).alias("closed"),
        F.coalesce(F.sum(F.when(started, F.col("bounty_amount"))), zero).cast("bigint").alias("offered"),
        F.coalesce(F.sum(F.when(closed, F.col("bounty_amount"))), zero).cast("bigint").alias("awarded"))


def post_vote_summary(votes: DataFrame, posts: DataFrame, dump=None) -> DataFrame:
    """Vote totals per voted post next to the score stored in the newest dump."""
    t = F.col("vote_type_id")
    zero = F.lit(0).cast("bigint")
    v = votes.groupBy("site", "post_id").agg(
        F.count_if(t == 2).alias("up"), F.count_if(t == 3).alias("down"),
        F.count_if(t == 5).alias("favorites"),
        F.coalesce(F.sum(F.when(t == 9, F.col("bounty_amount"))), zero).cast("bigint")
        .alias("bounty_awarded"))
    d = tables.dump_value(dump, posts)
    scores = (tables.distinct_rows(tables.in_dump(posts, d), ["site", "id"], ["score"])
              .select("site", F.col("id").alias("post_id"), F.col("score").alias("stored_score")))
    return v.join(scores, ["site", "post_id"], "left")


def comment_mentions(comments: DataFrame) -> DataFrame:
    """Distinct comments mentioning each lower-cased @name, per site."""
    c = tables.distinct_rows(comments, ["site", "id"], ["text"])
    named = c.select("site", F.explode(mentions("text")).alias("name"))
    return named.groupBy("site", "name").agg(F.count(F.lit(1)).alias("mentions"))


def exact_duplicate_titles(posts: DataFrame, dump=None) -> DataFrame:
    """Questions whose normalised titles are shared with another question of the site.

    Groups are found by aggregation on ``(site, key)`` and joined back, so a
    very common title is split by AQE's skew handling instead of being sorted
    in one window task.
    """
    d = tables.dump_value(dump, posts)
    # The Python key function runs once per question: the keyed rows are
    # checkpointed before both the grouping and the join read them. Null
    # keys (empty titles) never match in the equi-join.
    q = _questions(posts, d, ["title"]).select("site", "id", title_key("title").alias("key"))
    q = cut_lineage(q)
    groups = q.groupBy("site", "key").agg(F.min("id").alias("group_id"),
                                          F.count(F.lit(1)).alias("group_size"))
    groups = groups.where(F.col("key").isNotNull() & (F.col("group_size") >= 2))
    return q.join(groups, ["site", "key"]).select("site", "id", "group_id", "group_size")


# ------------------------------------------------------------ time series

def rolling_7day_posts(posts: DataFrame, dump=None) -> DataFrame:
    """Posts per site and day, and in the seven days ending that day."""
    d = tables.dump_value(dump, posts)
    p = tables.distinct_rows(tables.in_dump(posts, d), ["site", "id"], ["creation_date"])
    daily = p.groupBy("site", F.to_date("creation_date").alias("day")).agg(
        F.count(F.lit(1)).alias("posts_day"))
    daynum = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("site").orderBy(daynum).rangeBetween(-6, 0)
    return daily.withColumn("posts_7d", F.sum("posts_day").over(w).cast("bigint"))


# ------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) with the default parameters: newest dump.

NEWEST_DUMP = "WITH d AS (SELECT max(dump_date) AS dump FROM posts)"

SITE_SUMMARY_SQL = NEWEST_DUMP + """,
u AS (SELECT site, count(DISTINCT id) AS users FROM users
      WHERE dump_date = (SELECT dump FROM d) GROUP BY site),
p AS (SELECT site, count(DISTINCT id) FILTER (WHERE post_type_id = 1) AS questions,
             count(DISTINCT id) FILTER (WHERE post_type_id = 2) AS answers,
             min(creation_date) AS first_post_at, max(creation_date) AS last_post_at
      FROM posts WHERE dump_date = (SELECT dump FROM d) GROUP BY site),
c AS (SELECT site, count(DISTINCT id) AS comments FROM comments GROUP BY site),
v AS (SELECT site, count(*) AS votes FROM votes GROUP BY site)
SELECT s.site, s.title, coalesce(u.users, 0), coalesce(p.questions, 0), coalesce(p.answers, 0),
       coalesce(c.comments, 0), coalesce(v.votes, 0), p.first_post_at, p.last_post_at
FROM sites s LEFT JOIN u ON u.site = s.site LEFT JOIN p ON p.site = s.site
LEFT JOIN c ON c.site = s.site LEFT JOIN v ON v.site = s.site
"""

MONTHLY_POSTS_PER_SITE_SQL = NEWEST_DUMP + """,
p AS (SELECT DISTINCT site, id, post_type_id, owner_user_id, creation_date FROM posts
      WHERE dump_date = (SELECT dump FROM d))
SELECT site, CAST(date_trunc('month', creation_date) AS DATE) AS month,
       count(*) FILTER (WHERE post_type_id = 1) AS questions,
       count(*) FILTER (WHERE post_type_id = 2) AS answers,
       count(DISTINCT owner_user_id) AS posters
FROM p GROUP BY 1, 2
"""

TOP_POSTERS_PER_SITE_SQL = NEWEST_DUMP + """,
p AS (SELECT DISTINCT site, id, owner_user_id FROM posts
      WHERE dump_date = (SELECT dump FROM d) AND owner_user_id IS NOT NULL),
c AS (SELECT site, owner_user_id, count(*) AS posts FROM p GROUP BY 1, 2),
r AS (SELECT site, CAST(row_number() OVER (PARTITION BY site ORDER BY posts DESC, owner_user_id)
             AS INTEGER) AS rank, owner_user_id, posts FROM c)
SELECT * FROM r WHERE rank <= 10
"""

ANSWER_RESPONSE_TIME_SQL = NEWEST_DUMP + """,
p AS (SELECT DISTINCT site, id, post_type_id, parent_id, creation_date FROM posts
      WHERE dump_date = (SELECT dump FROM d)),
f AS (SELECT site, parent_id, min(creation_date) AS first_answer_at FROM p
      WHERE post_type_id = 2 GROUP BY 1, 2)
SELECT q.site, q.id, q.creation_date, f.first_answer_at,
       epoch_ms(f.first_answer_at) - epoch_ms(q.creation_date)
FROM p q LEFT JOIN f ON q.site = f.site AND q.id = f.parent_id WHERE q.post_type_id = 1
"""

UNANSWERED_QUESTIONS_SQL = NEWEST_DUMP + """,
p AS (SELECT DISTINCT site, id, post_type_id, parent_id, creation_date, closed_date, title, score
      FROM posts WHERE dump_date = (SELECT dump FROM d))
SELECT q.site, q.id, q.creation_date, q.title, q.score FROM p q
WHERE q.post_type_id = 1 AND q.closed_date IS NULL
  AND NOT EXISTS (SELECT 1 FROM p a WHERE a.post_type_id = 2 AND a.site = q.site
                  AND a.parent_id = q.id)
"""

ACCEPTED_ANSWER_RATE_SQL = NEWEST_DUMP + """,
p AS (SELECT DISTINCT site, id, post_type_id, creation_date, accepted_answer_id FROM posts
      WHERE dump_date = (SELECT dump FROM d))
SELECT site, CAST(year(creation_date) AS INTEGER) AS year, count(*) AS questions,
       count(accepted_answer_id) AS accepted,
       CAST(count(accepted_answer_id) AS DOUBLE) / count(*) AS rate
FROM p WHERE post_type_id = 1 GROUP BY 1, 2
"""

REPUTATION_RANK_SQL = NEWEST_DUMP + """,
u AS (SELECT DISTINCT site, id, reputation FROM users WHERE dump_date = (SELECT dump FROM d))
SELECT site, id, reputation,
       CAST(dense_rank() OVER (PARTITION BY site ORDER BY reputation DESC) AS INTEGER) AS rank
FROM u
"""

SIGNUP_TO_FIRST_POST_SQL = NEWEST_DUMP + """,
u AS (SELECT DISTINCT site, id, creation_date FROM users WHERE dump_date = (SELECT dump FROM d)),
f AS (SELECT site, owner_user_id AS id, min(creation_date) AS first_post_at FROM posts
      WHERE dump_date = (SELECT dump FROM d) AND owner_user_id IS NOT NULL GROUP BY 1, 2)
SELECT u.site, u.id, f.first_post_at,
       CAST(floor((epoch_us(f.first_post_at) - epoch_us(u.creation_date)) / 86400000000.0) AS BIGINT)
FROM u LEFT JOIN f ON u.site = f.site AND u.id = f.id
"""

SIGNUP_COHORT_RETENTION_SQL = NEWEST_DUMP + """,
u AS (SELECT DISTINCT site, id, creation_date FROM users WHERE dump_date = (SELECT dump FROM d)),
act AS (SELECT site, owner_user_id AS uid, creation_date AS ts FROM posts
        WHERE dump_date = (SELECT dump FROM d) AND owner_user_id IS NOT NULL
        UNION ALL SELECT site, user_id, creation_date FROM comments WHERE user_id IS NOT NULL),
a AS (SELECT DISTINCT u.site, CAST(date_trunc('month', u.creation_date) AS DATE) AS cohort_month, u.id,
             CAST(date_diff('month', date_trunc('month', u.creation_date), date_trunc('month', act.ts))
                  AS INTEGER) AS months_after
      FROM u JOIN act ON act.site = u.site AND act.uid = u.id WHERE act.ts >= u.creation_date),
s AS (SELECT site, CAST(date_trunc('month', creation_date) AS DATE) AS cohort_month,
             count(*) AS cohort_size FROM u GROUP BY 1, 2)
SELECT a.site, a.cohort_month, a.months_after, s.cohort_size, count(*) AS active
FROM a JOIN s ON a.site = s.site AND a.cohort_month = s.cohort_month
GROUP BY a.site, a.cohort_month, a.months_after, s.cohort_size
"""

USER_POSTING_SESSIONS_SQL = NEWEST_DUMP + """,
p AS (SELECT DISTINCT site, id, owner_user_id, creation_date FROM posts
      WHERE dump_date = (SELECT dump FROM d) AND owner_user_id IS NOT NULL),
o AS (SELECT *, lag(creation_date) OVER (PARTITION BY site, owner_user_id
                                         ORDER BY creation_date, id) AS prev FROM p),
f AS (SELECT *, CASE WHEN prev IS NULL OR creation_date > prev + INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS st FROM o),
g AS (SELECT *, sum(st) OVER (PARTITION BY site, owner_user_id ORDER BY creation_date, id
                              ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT site, owner_user_id, min(creation_date), max(creation_date), count(*)
FROM g GROUP BY site, owner_user_id, sid
"""

CROSS_SITE_ACCOUNTS_SQL = NEWEST_DUMP + """,
u AS (SELECT DISTINCT site, id, account_id, reputation FROM users
      WHERE dump_date = (SELECT dump FROM d) AND account_id IS NOT NULL)
SELECT account_id, count(DISTINCT site), list_sort(list_distinct(list(site))), sum(reputation)
FROM u GROUP BY account_id HAVING count(DISTINCT site) >= 2
"""

BOUNTY_SUMMARY_SQL = """
SELECT site, CAST(date_trunc('month', creation_date) AS DATE) AS month,
       count(*) FILTER (WHERE vote_type_id = 8), count(*) FILTER (WHERE vote_type_id = 9),
       coalesce(sum(bounty_amount) FILTER (WHERE vote_type_id = 8), 0),
       coalesce(sum(bounty_amount) FILTER (WHERE vote_type_id = 9), 0)
FROM votes WHERE vote_type_id IN (8, 9) GROUP BY 1, 2
"""

POST_VOTE_SUMMARY_SQL = NEWEST_DUMP + """,
s AS (SELECT DISTINCT site, id, score FROM posts WHERE dump_date = (SELECT dump FROM d)),
v AS (SELECT site, post_id, count(*) FILTER (WHERE vote_type_id = 2) AS up,
             count(*) FILTER (WHERE vote_type_id = 3) AS down,
             count(*) FILTER (WHERE vote_type_id = 5) AS favorites,
             coalesce(sum(bounty_amount) FILTER (WHERE vote_type_id = 9), 0) AS bounty_awarded
      FROM votes GROUP BY 1, 2)
SELECT v.*, s.score FROM v LEFT JOIN s ON s.site = v.site AND s.id = v.post_id
"""

ROLLING_7DAY_POSTS_SQL = NEWEST_DUMP + """,
p AS (SELECT DISTINCT site, id, creation_date FROM posts WHERE dump_date = (SELECT dump FROM d)),
daily AS (SELECT site, CAST(creation_date AS DATE) AS day, count(*) AS posts_day FROM p GROUP BY 1, 2)
SELECT a.site, a.day, a.posts_day,
       (SELECT sum(b.posts_day) FROM daily b
        WHERE b.site = a.site AND b.day BETWEEN a.day - 6 AND a.day) AS posts_7d
FROM daily a
"""

# RE2 has no look-behind; consuming the preceding white space instead finds
# the same mentions, since a name never contains white space.
COMMENT_MENTIONS_SQL = """
WITH c AS (SELECT DISTINCT site, id, text FROM comments),
m AS (SELECT site, id, unnest(list_distinct(list_transform(
          regexp_extract_all(text, '(?:^|[\\s\\x0B\\pZ])@([\\pL\\pN_]+)', 1), lambda x: lower(x)))) AS name
      FROM c)
SELECT site, name, count(*) FROM m GROUP BY site, name
"""
