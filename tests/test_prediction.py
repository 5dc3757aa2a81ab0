"""Models on held-out rows, and as saved for new ones."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.ml import PipelineModel

from sitepulse import jobs
from tests.compare import duck

LABELS = {
    "close_prediction": ("p_closed", 0.58, """
        SELECT DISTINCT site, id, closed_date IS NOT NULL FROM posts
        WHERE post_type_id = 1 AND id % 5 = 0 AND dump_date = (SELECT max(dump_date) FROM posts)"""),
    "answer_acceptance_prediction": ("p_accepted", 0.7, """
        WITH p AS (SELECT DISTINCT * FROM posts WHERE dump_date = (SELECT max(dump_date) FROM posts))
        SELECT a.site, a.id, coalesce(q.accepted_answer_id = a.id, false) FROM p a
        JOIN p q ON a.site = q.site AND a.parent_id = q.id AND q.post_type_id = 1 WHERE a.post_type_id = 2 AND a.id % 5 = 0"""),
    "user_return_prediction": ("p_posts", 0.7, """
        WITH d AS (SELECT max(dump_date) AS dump, CAST(max(dump_date) + 1 AS TIMESTAMP) - INTERVAL 120 DAY AS t FROM posts),
        b AS (SELECT DISTINCT site, owner_user_id AS id, true AS back FROM posts, d WHERE dump_date = dump AND creation_date > t)
        SELECT DISTINCT site, id, coalesce(back, false) FROM users CROSS JOIN d LEFT JOIN b USING (site, id)
        WHERE dump_date = dump AND creation_date <= t AND id % 5 = 0"""),
}


def auc(scored: list[tuple[float, bool]]) -> float:
    good, bad = ([s for s, y in scored if y == side] for side in (True, False))
    return sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))


@pytest.mark.parametrize("name", LABELS)
def test_held_out_rows_are_ranked(spark, sf001, scratch, name):
    column, least, sql = LABELS[name]
    got = {(r["site"], r["id"]): r[column] for r in getattr(jobs, name)(spark, sf001, model_dir=scratch).collect()}
    labels = {(site, i): y for site, i, y in duck(sf001).execute(sql).fetchall()}
    if name != "answer_acceptance_prediction":
        assert got.keys() == labels.keys()
    assert all(0 <= p <= 1 for p in got.values())
    reached = auc([(p, labels[k]) for k, p in got.items()])
    assert reached >= least
    saved = json.loads(spark.read.text(os.path.join(scratch, "metrics")).first()[0])
    assert saved["test_auc"] == pytest.approx(reached, abs=0.01)


def test_saved_model_scores_a_new_row(spark, sf001, scratch):
    jobs.close_prediction(spark, sf001, model_dir=scratch)
    model = PipelineModel.load(os.path.join(scratch, "model"))
    features = [c for c in model.stages[2].getInputCols() if c != "site_flags"]
    new = spark.createDataFrame([("unheard.example", *[0.5] * len(features))], ["site", *features])
    assert 0 < model.transform(new).first()["probability"][1] < 1
