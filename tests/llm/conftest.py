"""Small document tables for the corpus tests. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def prose(seed: int, n: int) -> str:
    """Random words in lines, the same for equal arguments."""
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdeé") for _ in range(r.randint(2, 7))) + r.choice(["", "", ",", ".\n"])
                    for _ in range(n))


@pytest.fixture(scope="session")
def make(spark):
    """Builds documents from (doc_id, source, text) rows."""
    return lambda rows: spark.createDataFrame(
        [(i, s, None, len(t or ""), t) for i, s, t in rows], SCHEMA)


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty, blank and long texts, repeated rows, null ids and sources."""
    long_text = prose(1, 30_000)
    return [(1, "a", None), (2, "a", ""), (3, None, " \n\t\n"), (4, "b", long_text), (5, "b", long_text),
            (6, "é", "Same text for two rows"), (6, "é", "Same text for two rows"), (None, "a", "no id"),
            (7, "a", "x" * 100_000), *((i, "c", prose(i, 80)) for i in range(8, 20))]
