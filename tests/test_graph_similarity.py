"""Graph, similarity and model jobs against brute-force versions."""

from __future__ import annotations

import os
import random
import unicodedata
from collections import defaultdict
from itertools import combinations

import pyarrow.parquet as pq

from sitepulse import jobs
from sitepulse.plans import similarity


def _dump_posts(root):
    rows = pq.read_table(os.path.join(root, "posts.parquet")).to_pylist()
    newest = max(r["dump_date"] for r in rows)
    out = {}
    for r in rows:
        if r["dump_date"] == newest:
            out[(r["site"], r["id"])] = r
    return out


def _edges(posts):
    e = []
    for (site, _), r in posts.items():
        if r["post_type_id"] == 2 and r["owner_user_id"] is not None:
            q = posts.get((site, r["parent_id"]))
            if q and q["owner_user_id"] is not None and q["owner_user_id"] != r["owner_user_id"]:
                e.append((site, r["owner_user_id"], q["owner_user_id"]))
    return e


def test_components_match_union_find(spark, sf001):
    edges = _edges(_dump_posts(sf001))
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for site, a, b in edges:
        ra, rb = find((site, a)), find((site, b))
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    want = {}
    for members in groups.values():
        least = min(m[1] for m in members)
        for site, uid in members:
            want[(site, uid)] = (least, len(members))
    got = {(r.site, r.user_id): (r.component, r.component_size)
           for r in jobs.reply_graph_components(spark, sf001).collect()}
    assert got == want


def test_pagerank_matches_power_iteration(spark, sf001):
    edges = _edges(_dump_posts(sf001))
    by_site = defaultdict(lambda: defaultdict(float))
    for site, a, b in edges:
        by_site[site][(a, b)] += 1.0
    want = {}
    for site, w in by_site.items():
        nodes = sorted({x for e in w for x in e})
        n = len(nodes)
        out = defaultdict(float)
        for (a, _), v in w.items():
            out[a] += v
        rank = {x: 1.0 / n for x in nodes}
        for _ in range(500):
            dangling = sum(rank[x] for x in nodes if out[x] == 0)
            new = {x: 0.15 / n + 0.85 * dangling / n for x in nodes}
            for (a, b), v in w.items():
                new[b] += 0.85 * rank[a] * v / out[a]
            rank = new
        want.update({(site, x): r for x, r in rank.items()})
    got = {(r.site, r.user_id): r.rank for r in jobs.user_reply_rank(spark, sf001).collect()}
    assert got.keys() == want.keys()
    assert max(abs(got[k] - want[k]) for k in want) < 1e-8


def _words(title):
    if title is None:
        return frozenset()
    return frozenset(w.rstrip(".,?!") for w in unicodedata.normalize("NFKC", title).lower().split()) - {""}


def test_near_duplicates_recall_and_precision(spark, sf001):
    posts = _dump_posts(sf001)
    by_site = defaultdict(list)
    for (site, pid), r in posts.items():
        if r["post_type_id"] == 1:
            w = _words(r["title"])
            if w:
                by_site[site].append((pid, w))
    truth = set()
    for site, items in by_site.items():
        for (i, a), (j, b) in combinations(sorted(items), 2):
            if len(a & b) / len(a | b) >= 0.8:
                truth.add((site, i, j))
    got = {(r.site, r.id_a, r.id_b): r.jaccard for r in jobs.near_duplicate_titles(spark, sf001).collect()}
    assert all(v >= 0.8 for v in got.values())
    assert set(got) <= truth
    assert len(truth) > 0 and len(set(got) & truth) >= 0.95 * len(truth)


def test_unlike_titles_never_become_candidates(spark):
    # Made-up titles from few words: many pairs are half alike, few are similar.
    draw = random.Random(5)
    titles = [" ".join(draw.sample("a b c d e f g h i j k l m n o p q r s t".split(), draw.randint(3, 14))) for _ in range(1500)]
    sets = spark.createDataFrame([("s", i, t.split()) for i, t in enumerate(titles)], "site string, rep long, words array<string>")
    keys = similarity._keys(sets, 0.8)
    met = {tuple(r) for r in keys.alias("a").join(keys.alias("b"), "key").where("a.rep < b.rep").select("a.rep", "b.rep").collect()}
    words = [set(t.split()) for t in titles]
    alike = {(i, j) for i, j in combinations(range(len(words)), 2) if words[i] != words[j]
             and len(words[i] & words[j]) >= 0.8 * len(words[i] | words[j])}
    assert alike and alike <= met and len(met) < 0.05 * len(words) ** 2 / 2
