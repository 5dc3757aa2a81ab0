"""Reports that plan work: whom to ask, and what is left to download."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sitepulse import jobs
from sitepulse.plans import routing
from tests.compare import assert_same, duck


def test_experts_found_block_by_block(spark, sf001, monkeypatch):
    monkeypatch.setattr(routing, "BLOCK_SCORES", 100)
    monkeypatch.setattr(routing, "BLOCK_SETS", 50)
    assert_same(jobs.ask_active_experts(spark, sf001), duck(sf001), routing.ASK_ACTIVE_EXPERTS_SQL)


def test_best_users_of_tags_sum_over_tags():
    # User 3 leads in no tag but in their sum; user 1 loses by a negative score.
    scores = {("a", 1): 9, ("b", 1): -8, ("a", 2): 6, ("b", 4): 6, ("a", 3): 5, ("b", 3): 5, ("a", 5): 6, ("b", 6): -1}
    known = pd.DataFrame([(t, u, s) for (t, u), s in scores.items()], columns=["tag", "owner_user_id", "total_score"])
    sets = pd.DataFrame({"site": ["s"] * 3, "topics": [["a", "b"], ["b"], ["c"]]})
    got = [(list(r.topics), list(r.users), list(r.fits)) for r in routing.best_by_tags(sets, known, 3).itertuples()]
    assert got == [(["a", "b"], [3, 2, 4], [10, 6, 6]), (["b"], [4, 3], [6, 5])]
