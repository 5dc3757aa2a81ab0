"""Source divergence, conversation openings and language model scores against brute force.

All texts and chat turns are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitepulse.llm.language_model import score_texts
from sitepulse.llm.ngram_counts import pack, unpack
from sitepulse.llm.prefix_tree import join_stretches, prefix_tree
from sitepulse.llm.source_divergence import PIECE, audit_sources, price, terms_of
from sitepulse.operators.scans import running_totals
from tests.llm.conftest import prose

LOWER = {i: i + 32 for i in range(65, 91)}


def audited(rows, min_docs, top):
    """The audit of (lang, source, text) rows, term by term."""
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        uses[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    out = set()
    for lang in {g[0] for g in uses}:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        sources = [g[1] for g in uses if g[0] == lang]

        def shares(count):
            size = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (size + 5 * len(kept)) for t in kept}

        usual = shares(sum((uses[lang, s] for s in sources), Counter()))
        own = {s: shares(uses[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(usual[t] - own[s][t], t.encode()) for t in kept if uses[lang, s][t] and own[s][t] > usual[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, i.decode(), -v, k + 1) for k, (v, i) in enumerate(items)}
    return out


def test_audit_equals_brute_force(spark):
    rows = [("en" if i % 3 else None, f"s{i % 5}", prose(i, 60) + " The É é cat's") for i in range(60)]
    rows += [("en", "empty", None), ("en", None, ""), ("xx", "a", "rare words"), ("xx", "b", None), rows[1], rows[1]]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, n long, term string")
    got = [tuple(r) for r in audit_sources(docs, 5, 7).collect()]
    assert len(got) == len(set(got)) and set(got) == audited(rows, 5, 7)


def test_audit_of_no_documents(spark):
    assert audit_sources(spark.createDataFrame([], "lang string, source string, text string")).isEmpty()


def test_terms_of_a_long_text_are_not_cut():
    text = "Ab é " * (PIECE // 3) + "x" * (2 * PIECE)
    assert [t for part in terms_of(text) for t in part] == re.findall(rb"[a-z\x80-\xff]+", text.encode().lower())


def test_price_counts_shared_single_and_absent_terms():
    a, b = {1: 50, 4: 7, 9: 20}, {4: 9, 5: 30}
    want = sum(abs(a.get(t, 3) - b.get(t, 2)) for t in range(12))
    sides = [(np.array(list(x)), np.array(list(x.values())), rest) for x, rest in ((a, 3), (b, 2))]
    assert price(*sides[0], *sides[1], 12) == price(*sides[1], *sides[0], 12) == want


def openings(chats: dict[int, list]) -> set:
    """The rows of the tree for whole conversations."""
    members = defaultdict(list)
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    below = lambda k: [x for x in members if x[:len(k)] == k]
    children = Counter(k[:-1] for k in members if k)
    ends = lambda k: ",".join(str(c) for c in sorted(members[k]) if len(chats[c]) == len(k))
    return {(min(m), len(k), min(members[k[:-1]]) if k else None, len(m), children[k],
             sum(not children[x] for x in below(k)),
             sum((len(members[x]) - 1) * len(x[-1][1]) for x in below(k) if x),
             hashlib.sha256(ends(k).encode()).hexdigest()) for k, m in members.items()}


def test_prefix_tree_equals_brute_force(spark):
    say = lambda n: ("user" if n % 2 else "assistant", prose(n, 5))
    chats = {i: [say(n) for n in ([1, 2, 3, 4, 5][:i % 6] + [10 + i % 7] * (i % 3))] for i in range(60)}
    chats |= {100: [say(n) for n in range(300)], 101: [say(n) for n in range(299)], 102: [], 103: [("", "")]}
    rows = [(c, t or None, *turn, "x") for c, turns in chats.items() for t, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string")
    turns = turns.replace("", None, ["role", "text"]).union(spark.createDataFrame([(None, 1, "user", "no id", "")], turns.schema))
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    got = [tuple(r) for r in prefix_tree(turns, ids).collect()]
    assert len(got) == len(set(got)) and set(got) == openings(chats)


def test_no_conversations_have_no_tree(spark):
    assert prefix_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).isEmpty()


def test_running_totals_go_on_across_tasks(spark):
    rows = [(1 if i % 4 else i, i, i % 5, i * 7919) for i in range(3000)]
    df = spark.createDataFrame(rows, "g long, i long, n long, x long").repartition(7)
    n, x, want = Counter(), Counter(), set()
    for g, i, a, b in rows:
        n[g] += a
        x[g] ^= b
        want.add((g, i, n[g], x[g]))
    assert {tuple(r) for r in running_totals(df, "g", ["i"], ["n"], ["x"]).collect()} == want


@pytest.mark.parametrize("n", [1, 2, 50])
def test_stretches_end_where_the_list_leaves_them(n):
    arcs = np.arange(n) * 2
    end, steps = join_stretches(arcs, np.r_[arcs[1:], 99])
    assert (end == n - 1).all() and (steps == np.arange(n)[::-1]).all()


def test_language_model_counts_and_scores(spark):
    texts = [prose(i % 24, 40) for i in range(60)] + [None, prose(99, 20_000), "", " \n", "Unseen words only"]
    docs = spark.createDataFrame([(i if i != 5 else None, t, "x", 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, block string, learn long")
    held = F.coalesce(F.col("doc_id") % 5 == 1, F.lit(False))
    got = {r["doc_id"]: r for r in score_texts(docs, ~held).collect()}
    tokens = {i if i != 5 else None: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)), None]
              for i, t in enumerate(texts)}
    count = Counter(x for i, t in tokens.items() if i is None or i % 5 != 1 for x in t)
    size, n_words = sum(count.values()), len(count)
    assert len(got) == len(texts)
    for i, t in tokens.items():
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(t), sum(x in count for x in t), size)
        assert got[i]["base_score"] == pytest.approx(
            sum(math.log10((count[x] + 0.5) / (size + 0.5 * (n_words + 1))) for x in t))
        assert -math.inf < got[i]["score"] < 0
    # Held-out texts repeat others, which word pairs predict far better than single words.
    seen = [got[i] for i in range(1, 60, 5)]
    assert sum(r["score"] for r in seen) > 0.7 * sum(r["base_score"] for r in seen)


def test_language_model_without_texts(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(True)).isEmpty()
    nothing = score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), F.lit(False)).first()
    assert (nothing["train_tokens"], nothing["score"]) == (0, 0)


def test_packing_is_exact():
    values = np.array([0, 1, 255, 256, 2**63, 2**64 - 1], np.uint64)
    assert (unpack(pack(values)) == values).all() and len(unpack(pack(values[:0]))) == 0
