"""Predictive scores with Spark ML: question closing, answer acceptance, returning users.

Features are built with DataFrame expressions from the example's own row
and its owner's user row (one join on ``(site, owner)``, users reduced to the
dump first); models are Spark ML pipelines trained on the cluster. Each run
saves its fitted pipeline and writes its held-out AUC next to it.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.functions.text import strip_tags
from sitepulse.sources import tables
from sitepulse.session import cut_lineage

# Held-out rule: examples whose id is a multiple of five are scored, never trained on.
HOLDOUT_MODULUS = 5


def _owner_features(users: DataFrame, d) -> DataFrame:
    # Keyed on the dump date as well, users are shuffled anew for the join,
    # which lets Spark split the posts of an owner who has very many.
    u = tables.distinct_rows(tables.in_dump(users, d), ["site", "id", "dump_date"],
                             ["reputation", "creation_date", "up_votes", "down_votes", "views"])
    return u.select("site", F.col("id").alias("owner_user_id"),
                    F.log1p(F.greatest(F.col("reputation"), F.lit(0))).alias("owner_rep"),
                    F.col("creation_date").alias("owner_since"),
                    F.log1p(F.greatest(F.col("views"), F.lit(0))).alias("owner_views"),
                    F.log1p(F.greatest(F.col("up_votes"), F.lit(0))).alias("owner_up"),
                    F.log1p(F.greatest(F.col("down_votes"), F.lit(0))).alias("owner_down"))


def _fit_and_score(spark: SparkSession, examples: DataFrame, features: list[str], label: str,
                   out_col: str, model_dir: str, key: list[str]) -> DataFrame:
    """Train on all examples but the held-out ones and score those.

    The site is a category of the model itself, so the saved pipeline scores
    new rows of ``features`` and ``site`` without further tables.
    """
    examples = cut_lineage(examples.na.fill(0.0, subset=features))
    test = F.col("id") % HOLDOUT_MODULUS == 0
    site = StringIndexer(inputCol="site", outputCol="site_no", handleInvalid="keep", stringOrderType="alphabetAsc")
    site_flags = OneHotEncoder(inputCol="site_no", outputCol="site_flags", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[*features, "site_flags"], outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True)
    classifier = LogisticRegression(labelCol=label, featuresCol="features", maxIter=100,
                                    regParam=0.01, elasticNetParam=0.0)
    model = Pipeline(stages=[site, site_flags, assembler, scaler, classifier]).fit(examples.where(~test))
    model.write().overwrite().save(f"{model_dir}/model")
    scored = model.transform(examples.where(test))
    auc = BinaryClassificationEvaluator(labelCol=label, rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored)
    spark.createDataFrame([(json.dumps({"test_auc": auc}),)], "value string") \
        .coalesce(1).write.mode("overwrite").text(f"{model_dir}/metrics")
    return scored.select(*key, vector_to_array("probability")[1].alias(out_col))


def close_prediction(spark: SparkSession, users: DataFrame, posts: DataFrame, model_dir: str,
                     dump=None) -> DataFrame:
    """Probability that each held-out question of the dump gets closed."""
    d = tables.dump_value(dump, posts)
    questions = tables.in_dump(posts, d).where(F.col("post_type_id") == 1)
    q = tables.distinct_rows(questions, ["site", "id"],
                             ["owner_user_id", "creation_date", "score", "view_count",
                              "answer_count", "comment_count", "favorite_count", "title", "tags",
                              "body", "accepted_answer_id", "closed_date"])
    text = strip_tags("body")
    score = F.col("score").cast("double")
    ex = q.join(_owner_features(users, d), ["site", "owner_user_id"], "left").select(
        "site", "id",
        F.col("closed_date").isNotNull().cast("double").alias("label"),
        F.least(F.greatest(score, F.lit(-5.0)), F.lit(10.0)).alias("score"),
        (score < 0).cast("double").alias("negative"),
        (F.coalesce(F.col("answer_count"), F.lit(0)) == 0).cast("double").alias("unanswered"),
        F.col("accepted_answer_id").isNotNull().cast("double").alias("accepted"),
        F.log1p(F.greatest(F.col("view_count"), F.lit(0))).alias("views"),
        F.log1p(F.length(text)).alias("body_len"),
        F.log1p(F.greatest(F.datediff(F.to_date("creation_date"), F.to_date("owner_since")),
                           F.lit(0))).alias("owner_age"))
    features = [c for c in ex.columns if c not in ("site", "id", "label")]
    return _fit_and_score(spark, ex, features, "label", "p_closed", model_dir, ["site", "id"])


def answer_acceptance_prediction(spark: SparkSession, users: DataFrame, posts: DataFrame,
                                 model_dir: str, dump=None) -> DataFrame:
    """Probability that each held-out answer of the dump is the accepted one."""
    d = tables.dump_value(dump, posts)
    p = tables.distinct_rows(tables.in_dump(posts, d), ["site", "id"],
                             ["post_type_id", "parent_id", "owner_user_id", "creation_date", "score",
                              "comment_count", "body", "accepted_answer_id", "answer_count"])
    answers = p.where(F.col("post_type_id") == 2).drop("accepted_answer_id", "answer_count")
    questions = p.where(F.col("post_type_id") == 1).select(
        "site", F.col("id").alias("parent_id"), F.col("creation_date").alias("asked_at"),
        F.col("score").alias("q_score"), "accepted_answer_id", F.col("answer_count").alias("q_answers"),
        F.col("owner_user_id").alias("asker"))
    first = answers.groupBy("site", "parent_id").agg(F.min("creation_date").alias("first_at"),
                                                     F.max("score").alias("best_score"))
    ex = (answers.join(questions, ["site", "parent_id"]).join(first, ["site", "parent_id"])
          .join(_owner_features(users, d), ["site", "owner_user_id"], "left")
          .select("site", "id",
                  F.coalesce(F.col("accepted_answer_id") == F.col("id"), F.lit(False)).cast("double").alias("label"),
                  F.col("score").cast("double").alias("score"),
                  (F.col("score") == F.col("best_score")).cast("double").alias("top_score"),
                  F.col("comment_count").cast("double").alias("comments"),
                  F.log1p(F.length(strip_tags("body"))).alias("body_len"),
                  (F.col("creation_date") == F.col("first_at")).cast("double").alias("first_answer"),
                  F.log1p(F.greatest(F.timestamp_diff("HOUR", "asked_at", "creation_date"), F.lit(0)))
                  .alias("hours_after"),
                  F.col("q_score").cast("double").alias("q_score"),
                  F.col("q_answers").cast("double").alias("q_answers"),
                  (F.col("owner_user_id") == F.col("asker")).cast("double").alias("self_answer"),
                  "owner_rep", "owner_views", "owner_up", "owner_down"))
    features = [c for c in ex.columns if c not in ("site", "id", "label")]
    return _fit_and_score(spark, ex, features, "label", "p_accepted", model_dir, ["site", "id"])


def _habits(events: DataFrame, user: str, at, name: str) -> DataFrame:
    """How often and how lately each user did something before ``at``."""
    age = F.timestamp_diff("DAY", "creation_date", at)
    return events.where((F.col("creation_date") <= at) & F.col(user).isNotNull()).groupBy(
        "site", F.col(user).alias("id")).agg(
        F.log1p(F.count("*")).alias(f"{name}_all"),
        *[F.log1p(F.count_if(age < n)).alias(f"{name}_{n}") for n in (30, 90, 180, 365)],
        F.exp(-F.min(age) / 120).alias(f"{name}_fresh"),
        F.log1p(F.count_distinct(F.date_trunc("month", F.col("creation_date").cast("timestamp")))).alias(f"{name}_months"))


def user_return_prediction(spark: SparkSession, users: DataFrame, posts: DataFrame, comments: DataFrame,
                           model_dir: str, dump=None, days: int = 120) -> DataFrame:
    """Probability that each held-out user posts within ``days``, from what was known before.

    The look back ends ``days`` before the end of the dump, so that the dump
    itself tells who came back. Events are summed up per user before any join.
    """
    d = tables.dump_value(dump, posts)
    at = tables.dump_end(d) - F.make_dt_interval(F.lit(days))
    owned = tables.distinct_rows(tables.in_dump(posts, d).where(F.col("owner_user_id").isNotNull()), ["site", "id"],
                                 ["owner_user_id", "creation_date"])
    said = tables.distinct_rows(comments, ["site", "id"], ["user_id", "creation_date"])
    came_back = owned.where(F.col("creation_date") > at).select("site", F.col("owner_user_id").alias("id")).distinct()
    ex = (tables.distinct_rows(tables.in_dump(users, d), ["site", "id"], ["creation_date"])
          .where(F.col("creation_date") <= at)
          .select("site", "id", F.log1p(F.timestamp_diff("DAY", "creation_date", at)).alias("member_for"))
          .join(_habits(owned, "owner_user_id", at, "posts"), ["site", "id"], "left")
          .join(_habits(said, "user_id", at, "comments"), ["site", "id"], "left")
          .join(came_back.withColumn("label", F.lit(1.0)), ["site", "id"], "left").na.fill(0.0, ["label"]))
    features = [c for c in ex.columns if c not in ("site", "id", "label")]
    return _fit_and_score(spark, ex, features, "label", "p_posts", model_dir, ["site", "id"])
