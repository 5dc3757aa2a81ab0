"""Near-duplicate questions by title word-set similarity.

Similar sets differ in few words: at Jaccard t, sets of a and b words in at
most d = (a + b) (1 - t) / (1 + t). If the words are dealt by their hash into
d + 2 parts, two parts at least are therefore equal in both sets. Each set
gives a key for every two of its parts, and sets of a site that share a key
meet, so no similar pair is missed. A bit mask of the words tells most other
pairs apart right there; the exact similarity decides on the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.text import title_words
from sitepulse.sources import tables
from sitepulse.session import stored

# Keeps rounding from lowering a bound.
_SLACK = 1e-9


def _differing(words: Column, threshold: float) -> Column:
    """In how many words two similar sets may differ that have so many words together."""
    return F.floor(words * ((1 - threshold) / (1 + threshold)) + _SLACK).cast("int")


def _keys(sets: DataFrame, threshold: float) -> DataFrame:
    """``site``, ``rep``, ``n``, ``mask`` and ``key``: similar sets share a key."""
    n = F.col("n")
    least = _differing(n + F.ceil(n * threshold - _SLACK), threshold)
    most = _differing(n + F.floor(n / threshold + _SLACK), threshold)
    hashed = sets.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w))).withColumn("n", F.size("words"))
    mask = F.aggregate("hashes", F.lit(0).cast("long"), lambda m, h: m.bitwiseOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(h, 58).cast("int"))))
    # Sets that may not differ at all would be the same one.
    dealt = hashed.where(most > 0).select("site", "rep", "n", mask.alias("mask"), "hashes", F.explode(
        F.sequence(F.greatest(least, F.lit(1)), most)).alias("d"))
    count = F.col("d") + 2
    part = lambda i: F.aggregate("hashes", F.lit(0).cast("long"), lambda x, h: F.when(
        F.pmod(h, count) == i, x.bitwiseXOR(h)).otherwise(x))
    dealt = dealt.withColumn("parts", F.transform(F.sequence(F.lit(0), F.col("d") + 1), part))
    pairs = F.flatten(F.transform("parts", lambda x, i: F.transform(
        F.slice("parts", i + 2, count), lambda y, j: F.xxhash64("d", i, j, x, y))))
    return dealt.select("site", "rep", "n", "mask", F.explode(pairs).alias("key"))


def near_duplicate_titles(posts: DataFrame, dump=None, threshold: float = 0.8) -> DataFrame:
    """Pairs of questions of one site whose title word sets have Jaccard >= threshold."""
    d = tables.dump_value(dump, posts)
    questions = tables.in_dump(posts, d).where(F.col("post_type_id") == 1)
    q = tables.distinct_rows(questions, ["site", "id"], ["title"])
    # The Python word-set function runs once per question: its output is
    # stored before anything filters or reads it twice.
    q = stored(q.select("site", "id", title_words("title").alias("words")), "title-words").where(F.size("words") > 0)
    # Identical word sets are compared once, however many questions have them.
    sets = stored(q.groupBy("site", "words").agg(F.min("id").alias("rep"), F.count("*").alias("copies")), "title-sets")
    copied = q.join(sets.where("copies > 1"), ["site", "words"]).select("site", "rep", "id")
    members = copied.unionByName(sets.where("copies = 1").select("site", "rep", F.col("rep").alias("id")))
    keys = _keys(sets, threshold)
    a, b = keys.alias("a"), keys.alias("b")
    fewest, most = F.least("a.n", "b.n"), F.greatest("a.n", "b.n")
    candidates = stored(
        a.join(b, (F.col("a.site") == F.col("b.site")) & (F.col("a.key") == F.col("b.key"))
               & (F.col("a.rep") < F.col("b.rep")) & (fewest >= most * threshold - _SLACK)
               & (F.bit_count(F.col("a.mask").bitwiseXOR(F.col("b.mask"))) <= _differing(F.col("a.n") + F.col("b.n"), threshold)))
        .select(F.col("a.site").alias("site"), F.col("a.rep").alias("rep_a"), F.col("b.rep").alias("rep_b"))
        .distinct(), "title-candidates")
    wa = sets.select("site", F.col("rep").alias("rep_a"), F.col("words").alias("wa"))
    wb = sets.select("site", F.col("rep").alias("rep_b"), F.col("words").alias("wb"))
    similar = stored(
        candidates.join(wa, ["site", "rep_a"]).join(wb, ["site", "rep_b"])
        .select("site", "rep_a", "rep_b",
                (F.size(F.array_intersect("wa", "wb")) / F.size(F.array_union("wa", "wb"))).alias("jaccard"))
        .where(F.col("jaccard") >= threshold), "similar-titles")
    ma = members.select("site", F.col("rep").alias("rep_a"), F.col("id").alias("x"))
    mb = members.select("site", F.col("rep").alias("rep_b"), F.col("id").alias("y"))
    across = (similar.join(ma, ["site", "rep_a"]).join(mb, ["site", "rep_b"])
              .select("site", F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"),
                      "jaccard"))
    m1, m2 = copied.alias("m1"), copied.alias("m2")
    within = (m1.join(m2, (F.col("m1.site") == F.col("m2.site")) & (F.col("m1.rep") == F.col("m2.rep"))
                      & (F.col("m1.id") < F.col("m2.id")))
              .select(F.col("m1.site").alias("site"), F.col("m1.id").alias("id_a"),
                      F.col("m2.id").alias("id_b"), F.lit(1.0).alias("jaccard")))
    return within.unionByName(across)
