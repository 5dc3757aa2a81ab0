"""Bringing open questions to people who are likely to answer them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.plans.analytics import unanswered_questions
from sitepulse.plans.tags import TAGS_CTE, tag_array, tag_scores
from sitepulse.session import stored
from sitepulse.sources import tables

# Scores and sets of tags that one task compares at a time, about.
BLOCK_SCORES = 500_000
BLOCK_SETS = 5_000


def best_by_tags(sets: pd.DataFrame, known: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k users with the highest positive sums of scores over each set of tags.

    ``known`` has a row for each tag and user. A user whose sum reaches a
    bound has at least the bound's equal share in one of the tags. The k best
    of each tag set the bound, and only users above their share are summed.
    """
    by_tag = {}
    for tag, rows in known.sort_values("owner_user_id").groupby("tag"):
        users, scores = rows["owner_user_id"].to_numpy(), rows["total_score"].to_numpy()
        order = np.argsort(-scores, kind="stable")
        by_tag[tag] = users, scores, users[order], -scores[order]

    def sums(topics, counts):
        found = np.unique(np.concatenate([t[2][:n] for t, n in zip(topics, counts)]))
        total = np.zeros(len(found), np.int64)
        for users, scores, _, _ in topics:
            at = np.minimum(np.searchsorted(users, found), len(users) - 1)
            total += np.where(users[at] == found, scores[at], 0)
        return found, total

    out = []
    for site, tags in zip(sets["site"], sets["topics"]):
        topics = [by_tag[t] for t in tags if t in by_tag]
        if not topics:
            continue
        _, total = sums(topics, [k] * len(topics))
        bound = max(1, np.sort(total)[-k] if len(total) >= k else 1)
        share = -(-bound // len(topics))
        found, total = sums(topics, [np.searchsorted(t[3], -share, side="right") for t in topics])
        best = np.lexsort((found, -total))[:k]
        best = best[total[best] > 0]
        out.append((site, tags, found[best], total[best]))
    return pd.DataFrame(out, columns=["site", "topics", "users", "fits"])


def ask_active_experts(users: DataFrame, posts: DataFrame, dump=None, days: int = 120, k: int = 5) -> DataFrame:
    """For each unanswered question, the k active users whose answers on its tags earned the most.

    Active users posted within ``days`` before the end of the dump; user -1 is
    no person. Questions with equal tags share one ranking, so the scores are
    summed once for each set of tags and not for each question. Its first
    k + 1 users are enough, as only the asker is left out.
    """
    d = tables.dump_value(dump, posts)
    owned = tables.in_dump(posts, d).where("owner_user_id is not null")
    start = tables.dump_end(d) - F.make_dt_interval(F.lit(days))
    active = owned.where((F.col("creation_date") > start) & (F.col("owner_user_id") != -1)).select(
        "site", "owner_user_id").distinct().join(
        tables.in_dump(users, d).select("site", F.col("id").alias("owner_user_id")), ["site", "owner_user_id"], "left_semi")
    asked = tables.distinct_rows(tables.in_dump(posts, d).where("post_type_id = 1"), ["site", "id"], ["tags", "owner_user_id"])
    questions = asked.join(unanswered_questions(posts, d).select("site", "id"), ["site", "id"], "left_semi").select(
        "site", F.col("id").alias("question_id"), F.col("owner_user_id").alias("asker"), F.array_sort(tag_array("tags")).alias("topics"))
    known = stored(tag_scores(posts, d).join(active, ["site", "owner_user_id"], "left_semi").where(
        "total_score <> 0").select("site", "tag", "owner_user_id", "total_score"), "known_tags")
    sets = stored(questions.where(F.size("topics") > 0).select("site", "topics").distinct(), "asked_tags")
    # Every block of a site's users meets every block of its sets of tags.
    blocks = known.groupBy("site").agg(F.ceil(F.count("*") / BLOCK_SCORES).alias("user_blocks")).join(
        sets.groupBy("site").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("set_blocks")), "site")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    sets = sets.join(F.broadcast(blocks), "site").select(
        "site", "topics", every("user_blocks").alias("users_no"), F.pmod(F.xxhash64("topics"), "set_blocks").alias("sets_no"))
    known = known.join(F.broadcast(blocks), "site").select(
        "site", "tag", "owner_user_id", "total_score", F.pmod(F.xxhash64("owner_user_id"), "user_blocks").alias("users_no"),
        every("set_blocks").alias("sets_no"))
    place = ["site", "users_no", "sets_no"]
    # Few bytes but much work: a number of partitions that is given isn't reduced for small input.
    tasks = int(posts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fits = sets.repartition(tasks, *place).groupBy(*place).cogroup(known.repartition(tasks, *place).groupBy(*place)).applyInPandas(
        lambda s, w: best_by_tags(s, w, k + 1), "site string, topics array<string>, users array<bigint>, fits array<bigint>").select(
        "site", "topics", F.inline(F.arrays_zip(F.col("users").alias("user_id"), F.col("fits").alias("fit"))))
    best = [F.desc("fit"), "user_id"]
    place = F.row_number().over(Window.partitionBy("site", "topics").orderBy(*best))
    first = fits.withColumn("place", place).where(F.col("place") <= k + 1).drop("place")
    rank = F.row_number().over(Window.partitionBy("site", "question_id").orderBy(*best))
    return questions.join(first, ["site", "topics"]).where("not user_id <=> asker").withColumn("rank", rank).where(
        F.col("rank") <= k).select("site", "question_id", "rank", "user_id", "fit")


# Reference SQL (DuckDB dialect), newest dump, 120 days, five users.
ASK_ACTIVE_EXPERTS_SQL = TAGS_CTE + """,
p AS (SELECT DISTINCT site, id, post_type_id, parent_id, owner_user_id, creation_date, closed_date, score FROM posts
      WHERE dump_date = (SELECT dump FROM d)),
t AS (SELECT a.site, tag, a.owner_user_id AS u, sum(a.score) AS total FROM p a JOIN qt ON a.site = qt.site AND a.parent_id = qt.id
      WHERE a.post_type_id = 2 AND a.owner_user_id IS NOT NULL GROUP BY ALL),
w AS (SELECT DISTINCT p.site, owner_user_id AS u FROM p JOIN users ON users.site = p.site AND users.id = owner_user_id
      AND users.dump_date = (SELECT dump FROM d)
      WHERE owner_user_id <> -1 AND p.creation_date > (SELECT CAST(dump + 1 AS TIMESTAMP) - INTERVAL 120 DAY FROM d)),
o AS (SELECT site, id, owner_user_id AS asker FROM p WHERE post_type_id = 1 AND closed_date IS NULL AND NOT EXISTS (
      SELECT 1 FROM p a WHERE a.post_type_id = 2 AND a.site = p.site AND a.parent_id = p.id)),
f AS (SELECT o.site, o.id, t.u, CAST(sum(total) AS BIGINT) AS fit FROM o JOIN qt ON o.site = qt.site AND o.id = qt.id
      JOIN t ON t.site = o.site AND t.tag = qt.tag JOIN w ON w.site = o.site AND w.u = t.u
      WHERE t.u IS DISTINCT FROM o.asker GROUP BY ALL HAVING sum(total) > 0)
SELECT site, id, CAST(row_number() OVER (PARTITION BY site, id ORDER BY fit DESC, u) AS INTEGER) AS rank, u, fit
FROM f QUALIFY rank <= 5
"""
