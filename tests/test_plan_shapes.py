"""Physical-plan properties the reports rely on at scale."""

from __future__ import annotations

import re

import pytest

from sitepulse import jobs


def _plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")


@pytest.fixture
def static_plans(spark):
    """Plans as planned before execution: AQE off, no size-based broadcast."""
    keys = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_top_k_limits_before_the_shuffle(spark, sf001, static_plans):
    tree = _plan(jobs.top_posters_per_site(spark, sf001)).split("\n\n")[0]
    lines = tree.splitlines()
    limits = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line]
    exchanges = [i for i, line in enumerate(lines) if "Exchange" in line]
    # A partial limit sits below (after, in print order) the window's exchange.
    assert len(limits) == 2 and limits[0] < exchanges[0] < limits[1]


def test_session_windows_partition_by_owner_and_month(spark, sf001, static_plans):
    plan = _plan(jobs.user_posting_sessions(spark, sf001))
    specs = re.findall(r"windowspecdefinition\(([^)]*)", plan)
    in_month = [s for s in specs if "month" in s and "owner_user_id" in s]
    assert in_month, specs
    by_owner_only = [s for s in specs if "owner_user_id" in s and "month" not in s.split("ORDER")[0]
                     and "creation_date" in s]
    assert not by_owner_only


def _node(plan: str, name: str) -> str:
    blocks = [b for b in plan.split("\n\n") if re.match(rf"\(\d+\) {name}\b", b.strip())]
    assert blocks, name
    return blocks[0]


def test_reputation_window_runs_over_distinct_values(spark, sf001, static_plans):
    window = _node(_plan(jobs.reputation_rank(spark, sf001)), "Window")
    inputs = re.findall(r"Input \[\d+\]: \[([^\]]*)\]", window)[0]
    assert "reputation" in inputs and not re.search(r"\bid#", inputs)


@pytest.mark.parametrize("job", [jobs.user_activity, jobs.site_summary, jobs.tag_pairs,
                                 jobs.user_posting_sessions, jobs.integrity_report])
def test_no_python_in_hot_paths(spark, sf001, job):
    assert "EvalPython" not in _plan(job(spark, sf001))


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(jobs.latest_post_per_owner(spark, sf001))
    pushed = re.findall(r"PushedFilters: \[(.*)\]", plan)[0]
    assert "GreaterThan(comment_count,0)" in pushed and "IsNotNull(owner_user_id)" in pushed
    assert "EqualTo(dump_date,ScalarSubquery" in pushed


def test_stored_counts_join_users_without_a_shuffle(spark, sf0001, static_plans):
    plan = _plan(jobs.user_activity_from_counts(spark, sf0001))
    tree = plan.split("\n\n")[0]
    assert "SortMergeJoin" in tree and "Exchange" not in tree, tree
    assert "Bucketed: true" in plan


def test_shingles_are_shuffled_once(spark, static_plans):
    from sitepulse.llm import similar_documents

    sets = spark.createDataFrame([(1, 40, list(range(10))), (2, 40, list(range(5, 15)))], "node long, n long, first array<long>")
    found = similar_documents._candidates(sets)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(shingle", plan)) == 1
    assert {r.shingle for r in found.collect()} == set(range(5, 10))
