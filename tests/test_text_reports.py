"""Text-heavy reports against brute-force Python versions over the same rows."""

from __future__ import annotations

import os
import re
import unicodedata
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from sitepulse import jobs
from sitepulse.plans import analytics

MENTION = re.compile(r"(?:^|(?<=\s))@(\w+)")


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_comment_mentions_brute_force(spark, which):
    root = os.path.join(os.environ["TEST_DATA_DIR"], which)
    comments = {(r["site"], r["id"]): r["text"]
                for r in pq.read_table(os.path.join(root, "comments.parquet")).to_pylist()}
    want = defaultdict(int)
    for (site, _), text in comments.items():
        for name in {m.lower() for m in MENTION.findall(text or "")}:
            want[(site, name)] += 1
    got = {(r.site, r.name): r.mentions for r in jobs.comment_mentions(spark, root).collect()}
    assert got == dict(want)


def _key(title):
    if title is None:
        return None
    k = " ".join(unicodedata.normalize("NFKC", title).lower().split())
    return k or None


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_exact_duplicate_titles_brute_force(spark, which):
    root = os.path.join(os.environ["TEST_DATA_DIR"], which)
    rows = pq.read_table(os.path.join(root, "posts.parquet")).to_pylist()
    newest = max(r["dump_date"] for r in rows)
    groups = defaultdict(set)
    for r in rows:
        if r["dump_date"] == newest and r["post_type_id"] == 1 and _key(r["title"]):
            groups[(r["site"], _key(r["title"]))].add(r["id"])
    want = {(site, i): (min(ids), len(ids))
            for (site, _), ids in groups.items() if len(ids) >= 2 for i in ids}
    got = {(r.site, r.id): (r.group_id, r.group_size)
           for r in jobs.exact_duplicate_titles(spark, root).collect()}
    assert got == want


def test_mentions_edge_cases(spark):
    # Made-up comment texts for the test.
    rows = [("s", 1, "@Anna thanks"), ("s", 2, "see @anna and @ANNA"), ("s", 3, "mail a@b.c"),
            ("s", 4, "@Jürgen_2 ok"), ("s", 5, "x\t@bob,"), ("s", 6, None), ("s", 1, "@Anna thanks")]
    df = spark.createDataFrame(rows, "site string, id bigint, text string")
    got = {(r.name, r.mentions) for r in analytics.comment_mentions(df).collect()}
    assert got == {("anna", 2), ("jürgen_2", 1), ("bob", 1)}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_distinct_commenters_within_bound(spark, which):
    root = os.path.join(os.environ["TEST_DATA_DIR"], which)
    rows = pq.read_table(os.path.join(root, "comments.parquet")).to_pylist()
    exact, total = defaultdict(set), defaultdict(int)
    for r in rows:
        if r["user_id"] is not None:
            key = (r["site"], r["creation_date"].date().replace(day=1))
            exact[key].add(r["user_id"])
            total[key] += 1
    got = {(r.site, r.month): (r.comments, r.commenters_est)
           for r in jobs.approx_distinct_commenters(spark, root).collect()}
    assert got.keys() == exact.keys()
    for k, (n, est) in got.items():
        assert n == total[k] and abs(est - len(exact[k])) <= 0.05 * len(exact[k])


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_score_quantiles_rank_error(spark, which):
    root = os.path.join(os.environ["TEST_DATA_DIR"], which)
    rows = pq.read_table(os.path.join(root, "posts.parquet")).to_pylist()
    newest = max(r["dump_date"] for r in rows)
    scores = defaultdict(dict)
    for r in rows:
        if r["dump_date"] == newest and r["post_type_id"] in (1, 2):
            scores[(r["site"], r["post_type_id"])][r["id"]] = r["score"]
    for r in jobs.approx_score_quantiles(spark, root).collect():
        s = sorted(scores[(r.site, r.post_type_id)].values())
        n = len(s)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
