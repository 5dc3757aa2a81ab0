"""Post operators against their DuckDB reference SQL, on sf0.01 and the odd tables."""

from __future__ import annotations

import pytest
from sitepulse.functions.text import TAG_PATTERN
from tests.compare import assert_same, duck


STRIP_CASES = [
    ("<p>Hallo <b>Welt</b></p>", "Hallo Welt"),
    ("<p>a</p><p>b</p>", "ab"),
    ("a < b and c > d", "a  d"),
    ("a < b", "a < b"),
    ("<a\nhref=\"x\">y</a>", "<a\nhref=\"x\">y"),
    ("<a\rb>y", "y"),
    ("<p>&amp; &lt;i&gt;</p>", "&amp; &lt;i&gt;"),
    ("<a title=\"x>y\">z</a>", "y\">z"),
    ("<<b>>", ">"),
    ("a< b>c", "ac"),
    ("", ""),
    (None, None),
]


def test_strip_tags_cases(spark):
    from pyspark.sql import functions as F

    from sitepulse.functions.text import strip_tags
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(STRIP_CASES)], "i int, s string")
    got = {r.i: r.t for r in df.select("i", strip_tags(F.col("s")).alias("t")).collect()}
    assert got == {i: want for i, (_, want) in enumerate(STRIP_CASES)}


def test_strip_tags_property(spark):
    import random
    import re

    from pyspark.sql import functions as F

    from sitepulse.functions.text import strip_tags
    rnd = random.Random(5)
    alphabet = ["<", ">", "a", " ", "\n", "\r", " ", "\u0085", "é", "/", "&"]
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 30))) for _ in range(3000)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r.i: r.t for r in df.select("i", strip_tags(F.col("s")).alias("t")).collect()}
    python_rule = re.compile("<.*?>")
    assert all(got[i] == python_rule.sub("", t) for i, t in enumerate(texts))
    assert TAG_PATTERN == "<[^>\n]*>"
