"""Values that must hold to the microsecond, in any time zone and at any size."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sitepulse import jobs
from sitepulse.operators.approx import approx_distinct_commenters
from sitepulse.operators import graph
from sitepulse.operators.graph import connected_components, pagerank
from sitepulse.sinks import messages
from sitepulse.sources.tables import load
from tests.compare import rows_of


def test_messages_hold_the_activity_row(spark, sf0001):
    rows = jobs.user_activity(spark, sf0001)
    sent = jobs.user_activity_messages(spark, sf0001)
    read = sent.select(F.from_json("value", rows.schema, {
        "timestampNTZFormat": messages.JSON_OPTIONS["timestampNTZFormat"]}).alias("v")).select("v.*")
    assert rows_of(read) == rows_of(rows)


def test_publishing_without_the_connector_says_so(spark, sf0001):
    with pytest.raises(RuntimeError, match="connector"):
        jobs.user_activity_messages(spark, sf0001, servers="localhost:1")


def test_spans_ignore_the_session_zone(spark, sf001):
    def both():
        return rows_of(jobs.answer_response_time(spark, sf001)), rows_of(jobs.signup_to_first_post(spark, sf001))

    expected = both()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert both() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_estimated_commenters_are_within_a_twentieth(spark):
    comments = load(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "comments")
    exact = comments.where("user_id is not null").groupBy(
        "site", F.trunc("creation_date", "month").alias("month")).agg(F.countDistinct("user_id").alias("n"))
    joined = approx_distinct_commenters(comments).join(exact, ["site", "month"])
    assert joined.count() == exact.count()
    assert joined.where(F.abs(F.col("commenters_est") - F.col("n")) > 0.05 * F.col("n")).count() == 0


def test_a_long_chain_is_one_component(spark):
    # Neighbours numbered so that the least label has far to travel.
    names = sorted(range(300), key=lambda i: (i * 7919) % 300)
    chain = spark.createDataFrame([("s", a, b) for a, b in zip(names, names[1:])], "site string, src long, dst long")
    assert {r["component"] for r in connected_components(chain).collect()} == {0}


def test_ranks_add_up(spark):
    edges = spark.createDataFrame([("s", i, i // 2, 1.0) for i in range(1, 50)], "site string, src long, dst long, weight double")
    assert pagerank(edges, tol=1e-6).agg(F.sum("rank")).first()[0] == pytest.approx(1.0)


def test_ranks_settle_in_few_tables_despite_dangling_nodes(spark, monkeypatch):
    written = []
    save = graph.Rounds.save
    monkeypatch.setattr(graph.Rounds, "save", lambda self, df: written.append(1) or save(self, df))
    # Every fifth node has no edge out of it.
    edges = spark.createDataFrame([("s", i, (i * k + k) % 200, 1.0) for i in range(200) if i % 5 for k in (3, 7, 11)],
                                  "site string, src long, dst long, weight double")
    assert pagerank(edges).agg(F.sum("rank")).first()[0] == pytest.approx(1.0)
    assert len(written) <= 8
