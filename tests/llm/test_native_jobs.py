"""Line removal, quality rules, source mix and preference pairs against plain Python versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sitepulse.llm import source_mix
from sitepulse.llm.line_dedup import drop_shared_lines
from sitepulse.llm.preferences import format_preferences
from sitepulse.llm.quality_rules import judge
from sitepulse.llm.source_mix import mix_sources, source_targets
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_shared_lines_go_from_all_but_the_last_holder(make):
    shared = "Subscribe to our weekly letter"
    rows = [(i, "a", f"own line number {i} {prose(i, 5)}\n  {shared.upper() if i % 2 else shared}\t\nshort\n{shared}")
            for i in range(5)]
    rows += [(9, "a", "Found in two documents only"), (10, "a", "Found in two documents only"), (11, "a", None)]
    got = {r["doc_id"]: r for r in drop_shared_lines(make(rows)).collect()}
    for i, _, text in rows[:4]:
        assert got[i]["text"] == "\n".join(x for x in text.split("\n") if shared.lower() not in x.lower())
        assert (got[i]["n_lines"], got[i]["n_dropped"]) == (text.count("\n") + 1, 2)
    assert got[4]["text"] == rows[4][2] and got[9]["n_dropped"] == 0
    assert (got[11]["text"], got[11]["n_lines"]) == ("", 1)


def test_dropped_lines_are_counted_without_ansi_mode(spark, make):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert [r["n_dropped"] for r in drop_shared_lines(make([(1, "a", "one\ntwo")])).collect()] == [0]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_quality_counts_match_plain_python(make, odd_rows):
    rows = [*odd_rows, (50, "a", "a b c a b c a b\n#$x\n#$x\n  \n"), (51, "a", "Der " * 60)]
    got = judge(make(rows)).collect()
    assert len(got) == len(rows)
    by_id = {r["doc_id"]: r for r in got}
    for i, _, text in rows:
        text = text or ""
        w = WORD.findall(text)
        grams = list(zip(w, w[1:], w[2:]))
        seen = Counter(grams)
        covered = {j + k for j, g in enumerate(grams) if seen[g] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        assert tuple(by_id[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want


def test_votes_tell_symbol_noise_from_prose(make):
    # Deliberately corrupted texts, made up for the test.
    noise = [(i, "a", " ".join(w + "$$$" for w in prose(i, 120).split())) for i in range(40)]
    clean = [(100 + i, "a", prose(100 + i, 120)) for i in range(160)]
    got = {r["doc_id"]: r["quality"] for r in judge(make(noise + clean)).collect()}
    assert all(got[i] < 0.5 for i, *_ in noise) and all(got[i] >= 0.5 for i, *_ in clean)


def test_targets_fill_up_to_the_limit():
    assert source_targets([100, 100, 100], [5, 2, 1]) == pytest.approx([187.5, 75, 37.5])
    got = source_targets([10, 500, 490], [5, 2, 1])
    assert got[0] == 30 and sum(got) == pytest.approx(1000) and got[1] == pytest.approx(2 * got[2])


def test_mix_meets_targets_without_overuse(make, odd_rows):
    rows = [*odd_rows, *((100 + i, "abcd"[i % 4], prose(i, 30 + i)) for i in range(80))]
    got = mix_sources(make(rows)).collect()
    assert len(got) == len(rows)
    taken, target = defaultdict(int), {}
    for r in got:
        assert r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - t) <= max(10, 0.02 * t) for s, t in target.items())
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(make(rows)).collect()))


def test_small_sources_meet_targets_beside_large_ones(spark, make):
    small = make([(i, f"small{i % 5}", prose(i, 4 + i % 5)) for i in range(25)]).select("doc_id", "source", "text")
    large = spark.range(100, 160, 1, 8).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("large"), F.col("id") % 3).alias("source"),
        F.repeat(F.lit("w "), 1_000_000).alias("text"))
    got = mix_sources(small.union(large)).groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"), F.count("first_slot").alias("placed")).collect()
    assert len(got) == 8
    for r in got:
        assert abs(r["taken"] - r["target"]) <= max(5, 0.01 * r["target"]), r
        assert r["placed"] >= 5


def test_documents_are_read_where_the_schedule_says(make, monkeypatch):
    monkeypatch.setattr(source_mix, "SPAN", 50)
    monkeypatch.setattr(source_mix, "LEAST_BLOCKS", 100)
    got = mix_sources(make([(i, "abc"[i % 3], prose(i, 100 + i)) for i in range(60)])).collect()
    sizes = {r["source"]: (r["source_size"], r["target"]) for r in got}
    lengths = {s: max(1, min(256, int(min(x)) // 100)) for s, x in sizes.items()}
    blocks = {s: -(-sizes[s][0] // n) for s, n in lengths.items()}
    shares = {s: sizes[s][1] * blocks[s] / sizes[s][0] for s in "abc"}
    n_slots, reads = round(sum(shares.values())), defaultdict(list)
    for k in range(n_slots):
        point = k * 0x9E3779B97F4A7C15 % 2**64 / 2**64 * n_slots
        reads["a" if point < shares["a"] else "b" if point < shares["a"] + shares["b"] else "c"].append(k)
    for s in "abc":
        begin = 0
        assert lengths[s] > 1
        for r in sorted((r for r in got if r["source"] == s), key=lambda r: (r["first_slot"] is None, r["first_slot"])):
            held = [(k, min(begin + r["size"], (b + 1) * lengths[s]) - max(begin, b * lengths[s]))
                    for i, k in enumerate(reads[s][:3 * blocks[s]]) for b in [i % blocks[s]]]
            held = [(k, n) for k, n in held if n > 0]
            if r["first_slot"] is None:
                assert r["taken"] == 0
                continue
            assert (r["taken"], r["first_slot"]) == (sum(n for _, n in held), held[0][0])
            begin += r["size"]


def test_preferences_share_one_prompt(spark):
    # Chat turns made up for the test.
    start = [("user", "Hi"), ("assistant", "Hello"), ("user", None)]
    sides = {(1, True): [*start, ("assistant", "Good"), ("user", "Thanks")], (1, False): [*start, ("assistant", "Bad")],
             (2, True): start, (2, False): start, (3, True): start[:1], (None, True): start}
    rows = [(p, c, i, r, t) for (p, c), turns in sides.items() for i, (r, t) in enumerate(turns)]
    df = spark.createDataFrame(rows + rows[:2], "pair_id long, chosen boolean, turn int, role string, text string")
    got = {r["pair_id"]: r for r in format_preferences(df).collect()}
    assert set(got) == {1, 2, 3}
    one = got[1]
    assert one["n_prompt_turns"] == 3 and one["prompt"].endswith("<|user|>\n<|end|>\n")
    assert [one["chosen"][a:b] for a, b in one["chosen_mask"]] == ["Good<|end|>\n"]
    assert [one["rejected"][a:b] for a, b in one["rejected_mask"]] == ["Bad<|end|>\n"]
    assert got[2]["chosen"] == got[2]["rejected"] == "" and got[3]["rejected"] == ""


def test_plans_hold_no_python(make):
    df = drop_shared_lines(make([(1, "a", "x")])).select(F.sha2(F.col("text").cast("binary"), 256))
    assert "Python" not in df._jdf.queryExecution().toString()
    assert df.first()[0] == hashlib.sha256(b"x").hexdigest()
