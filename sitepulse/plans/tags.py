"""Tag reports over the questions of one dump.

A question's tags are the lower-cased, distinct, non-empty names of its
``tags`` string, in either the ``<a><b>`` or the ``|a|b|`` form. Tags are
exploded next to the question key and counted with hash aggregation; the
number of distinct tags is a vocabulary, far smaller than the questions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions.text import tag_array
from sitepulse.sources import tables
from sitepulse.session import cut_lineage


def question_tags(posts: DataFrame, dump=None, cols: list[str] | None = None) -> DataFrame:
    """One row per (distinct question of the dump, tag)."""
    d = tables.dump_value(dump, posts)
    extra = cols or []
    questions = tables.in_dump(posts, d).where(F.col("post_type_id") == 1)
    q = tables.distinct_rows(questions, ["site", "id"], ["tags"] + extra)
    return q.select("site", "id", *extra, F.explode(tag_array("tags")).alias("tag"))


def tag_counts(posts: DataFrame, dump=None) -> DataFrame:
    """Questions carrying each tag, per site."""
    return question_tags(posts, dump).groupBy("site", "tag").agg(
        F.count(F.lit(1)).alias("questions"))


def tag_pairs(posts: DataFrame, dump=None) -> DataFrame:
    """Questions carrying both tags of each co-occurring pair, per site.

    Pairs are built inside each question's own tag array (its size is the
    number of tags on one question), never by joining questions together.
    """
    d = tables.dump_value(dump, posts)
    questions = tables.in_dump(posts, d).where(F.col("post_type_id") == 1)
    q = (tables.distinct_rows(questions, ["site", "id"], ["tags"])
         .select("site", "id", F.array_sort(tag_array("tags")).alias("t")))
    pairs = F.flatten(F.transform(
        F.col("t"),
        lambda a, i: F.transform(F.slice(F.col("t"), i + 2, F.size(F.col("t"))),
                                 lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))))
    exploded = q.where(F.size("t") >= 2).select("site", F.explode(pairs).alias("p"))
    return (exploded.groupBy("site", "p.tag_a", "p.tag_b")
            .agg(F.count(F.lit(1)).alias("questions")))


def top_tags_per_year(posts: DataFrame, dump=None, k: int = 5) -> DataFrame:
    """The k most used tags per site and year; ties go to the smaller tag."""
    qt = question_tags(posts, dump, ["creation_date"])
    counts = qt.groupBy("site", F.year("creation_date").alias("year"), "tag").agg(
        F.count(F.lit(1)).alias("questions"))
    w = Window.partitionBy("site", "year").orderBy(F.desc("questions"), F.asc("tag"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("site", "year", F.col("rank").cast("int"), "tag", "questions")


def tag_scores(posts: DataFrame, dump=None) -> DataFrame:
    """Answers and their total score per site, tag and owner; an answer counts for each tag of its question."""
    d = tables.dump_value(dump, posts)
    answers = tables.distinct_rows(
        tables.in_dump(posts, d).where((F.col("post_type_id") == 2) & F.col("owner_user_id").isNotNull()),
        ["site", "id"], ["parent_id", "owner_user_id", "score"])
    # Answers of one owner to one question are summed before tags multiply them.
    per_question = answers.groupBy("site", "parent_id", "owner_user_id").agg(
        F.count("*").alias("answers"), F.sum("score").alias("total_score"))
    topics = question_tags(posts, d).withColumnRenamed("id", "parent_id")
    return per_question.join(topics, ["site", "parent_id"]).groupBy("site", "tag", "owner_user_id").agg(
        F.sum("answers").alias("answers"), F.sum("total_score").alias("total_score"))


def tag_experts(posts: DataFrame, dump=None, k: int = 10) -> DataFrame:
    """The k owners per site and tag whose answers earned the highest total score.

    Ties go to more answers, then to the smaller user id.
    """
    totals = tag_scores(posts, dump)
    w = Window.partitionBy("site", "tag").orderBy(F.desc("total_score"), F.desc("answers"), "owner_user_id")
    return (totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("site", "tag", "rank", "owner_user_id", "answers", "total_score"))


def closed_question_rate(posts: DataFrame, dump=None) -> DataFrame:
    """Share of closed questions per site and tag."""
    qt = question_tags(posts, dump, ["closed_date"])
    g = qt.groupBy("site", "tag").agg(
        F.count(F.lit(1)).alias("questions"),
        F.count("closed_date").alias("closed"))
    return g.withColumn("rate", F.col("closed") / F.col("questions"))


def approx_top_tags(posts: DataFrame, dump=None, support: float = 0.01) -> DataFrame:
    """Network-wide heavy-hitter tags: counts above ``support`` of all tag incidences.

    Counting per tag is a single pass with map-side combining, and exact, so
    the reported counts never over- or under-count; the total incidences are
    summed from the checkpointed per-tag counts, never through one task
    holding all tags.
    """
    counts = question_tags(posts, dump).groupBy("tag").agg(
        F.count(F.lit(1)).alias("questions_est"))
    # One row per tag: checkpointed so the total and the filter share one
    # pass over the questions instead of each recomputing the counts.
    counts = cut_lineage(counts)
    total = counts.select(F.sum("questions_est")).scalar()
    return counts.where(F.col("questions_est") > F.lit(support) * total)


TAGS_CTE = """WITH d AS (SELECT max(dump_date) AS dump FROM posts),
q AS (SELECT DISTINCT site, id, tags, creation_date, closed_date FROM posts
      WHERE dump_date = (SELECT dump FROM d) AND post_type_id = 1),
qt AS (SELECT DISTINCT site, id, creation_date, closed_date, tag
       FROM (SELECT site, id, creation_date, closed_date,
                    unnest(regexp_split_to_array(lower(tags), '[<>|]')) AS tag FROM q)
       WHERE tag <> '')
"""

# Reference SQL (DuckDB dialect), newest dump.
TAG_COUNTS_SQL = TAGS_CTE + "SELECT site, tag, count(*) FROM qt GROUP BY site, tag"

TAG_PAIRS_SQL = TAGS_CTE + """
SELECT a.site, a.tag, b.tag, count(*) FROM qt a JOIN qt b
  ON a.site = b.site AND a.id = b.id AND a.tag < b.tag
GROUP BY a.site, a.tag, b.tag
"""

TOP_TAGS_PER_YEAR_SQL = TAGS_CTE + """,
c AS (SELECT site, CAST(year(creation_date) AS INTEGER) AS year, tag, count(*) AS questions
      FROM qt GROUP BY 1, 2, 3),
r AS (SELECT site, year, CAST(row_number() OVER (PARTITION BY site, year
             ORDER BY questions DESC, tag) AS INTEGER) AS rank, tag, questions FROM c)
SELECT * FROM r WHERE rank <= 5
"""

TAG_EXPERTS_SQL = TAGS_CTE + """,
a AS (SELECT DISTINCT site, id, parent_id, owner_user_id, score FROM posts
      WHERE post_type_id = 2 AND owner_user_id IS NOT NULL AND dump_date = (SELECT max(dump_date) FROM posts)),
t AS (SELECT a.site, tag, a.owner_user_id, count(*) AS answers, CAST(sum(a.score) AS BIGINT) AS total_score
      FROM a JOIN qt ON a.site = qt.site AND a.parent_id = qt.id GROUP BY 1, 2, 3)
SELECT site, tag, CAST(row_number() OVER (PARTITION BY site, tag
       ORDER BY total_score DESC, answers DESC, owner_user_id) AS INTEGER) AS rank,
       owner_user_id, answers, total_score
FROM t QUALIFY rank <= 10
"""

CLOSED_QUESTION_RATE_SQL = TAGS_CTE + """
SELECT site, tag, count(*), count(closed_date), CAST(count(closed_date) AS DOUBLE) / count(*)
FROM qt GROUP BY site, tag
"""

APPROX_TOP_TAGS_SQL = TAGS_CTE + """,
c AS (SELECT tag, count(*) AS n FROM qt GROUP BY tag)
SELECT tag, n FROM c WHERE n > 0.01 * (SELECT sum(n) FROM c)
"""
