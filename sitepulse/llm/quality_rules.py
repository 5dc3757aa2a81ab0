"""Quality rules combined by weak supervision.

Each rule votes for or against a document, or abstains. How far a rule can be
trusted is learned from agreement alone: expectation-maximisation over the
counts of vote patterns gives every rule an accuracy, and a document is kept
by its posterior probability, not by having to pass every rule.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.columns import BLANKS, stored, table, words

#: Against, abstaining, for.
VOTES = (-1, 0, 1)
#: The chance of each vote on a good and on a bad document before anything is learned.
START = {-1: (0.01, 0.35), 0: (0.09, 0.1), 1: (0.9, 0.55)}
#: What these beliefs weigh against the observed votes.
BELIEF = 0.05
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` reduced to ``doc_id`` and the counts that the rules read.

    ``n_repeat_words`` are the words covered by a 3-word window that the text
    holds at least twice. Windows are compared by a 64-bit hash within one
    text; sorting puts equal ones side by side, so long texts stay cheap. A
    null or blank text has no words and all counts 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.trim(x, F.lit(BLANKS)) != "")
    symbols = F.regexp_replace(text, f"[^{SYMBOLS}]+", "")
    base = docs.select(
        "doc_id", words(F.col("text")).alias("tokens"), lines.alias("lines"),
        F.char_length(symbols).cast("long").alias("n_symbols"),
        F.char_length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long").alias("n_capitals"))
    hashed = base.select(
        "doc_id", "n_symbols", "n_capitals", F.size("tokens").cast("long").alias("n_words"),
        F.char_length(F.array_join("tokens", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        # The last two windows run past the end; shorter than the rest, they equal none of them.
        F.transform("tokens", lambda w, i: F.xxhash64(
            w, F.get("tokens", i + 1), F.get("tokens", i + 2))).alias("windows"))
    placed = hashed.withColumn("placed", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twice = F.filter(
        F.transform("placed", lambda x, i: F.when(
            (x["h"] == F.get("placed", i - 1)["h"]) | (x["h"] == F.get("placed", i + 1)["h"]), x["i"])),
        lambda i: i.isNotNull())
    covered = F.size(F.array_distinct(F.flatten(
        F.transform(twice, lambda i: F.array(i, i + 1, i + 2)))))
    return placed.select("doc_id", *COUNTS[:4], "n_capitals", F.when(
        F.col("placed").isNull(), F.lit(0)).otherwise(covered).cast("long").alias("n_repeat_words"))


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, F.lit(-1)).when(good, F.lit(1)).otherwise(F.lit(0))


def default_rules() -> dict[str, Column]:
    """Votes by name: 1 for a good document, -1 against it, 0 to abstain.

    Accuracies are learned from agreement, so each weakness should show in more
    than one rule, as symbols do by word and by character.
    """
    n = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    length, repeats = F.col("word_chars") / n, F.col("n_repeat_words") / n
    return {
        "length": _vote(F.col("n_words") >= 80, F.col("n_words") < 20),
        "word_length": _vote(length.between(3.5, 8), (length < 2.5) | (length > 12)),
        "symbols": _vote(F.col("n_symbols") / n < 0.05, F.col("n_symbols") / n > 0.2),
        "symbol_share": _vote(F.col("n_symbols") / chars < 0.01, F.col("n_symbols") / chars > 0.04),
        "capitals": _vote(F.col("n_capitals") / chars < 0.1, F.col("n_capitals") / chars > 0.3),
        "repeated_words": _vote(repeats < 0.2, repeats > 0.4),
        "repeated_lines": _vote(F.col("n_dup_lines") == 0, F.col("n_dup_lines") > 5),
    }


@dataclass
class VoteModel:
    """Share of good documents, and each rule's chance of each vote on good and on bad ones.

    To begin with, each rule is taken to object to a third of the bad documents
    and to few of the good.
    """

    rules: list[str]
    good: float = 0.8
    chances: dict[tuple[str, int], tuple[float, float]] = field(default_factory=dict)

    def odds(self, rule: str, vote: int) -> float:
        """What one vote adds to the log-odds of a good document."""
        good, bad = self.chances.get((rule, vote), START[vote])
        return math.log(good / bad)

    def probability(self, votes) -> float:
        """Posterior probability of a good document for one pattern of votes."""
        return 1 / (1 + math.exp(-sum(
            (self.odds(r, votes[r]) for r in self.rules), math.log(self.good / (1 - self.good)))))

    def posterior(self) -> Column:
        """The same as a column over vote columns."""
        odds = F.lit(math.log(self.good / (1 - self.good)))
        for r in self.rules:
            against, none, for_ = (self.odds(r, v) for v in VOTES)
            odds = odds + F.when(F.col(r) == -1, against).when(F.col(r) == 0, none).otherwise(for_)
        return 1 / (1 + F.exp(-odds))


def fit_votes(votes: DataFrame, rules: list[str], rounds: int = 12) -> VoteModel:
    """Learn the rules' accuracies from how often each pattern of votes occurs.

    Only those counts reach the driver: at most three to the power of the number
    of rules, however many documents there are. An objection never counts in favour of a
    document, nor a vote for it against it. Without any votes the starting
    values stay.
    """
    model = VoteModel(rules)
    patterns = votes.groupBy(*rules).agg(F.count("*").alias("n")).collect()
    total = sum(row["n"] for row in patterns)
    for _ in range(rounds if total else 0):
        prior = [BELIEF * total * x for x in (model.good, 1 - model.good)]
        sums = {(r, v): [x * w for x, w in zip(START[v], prior)] for r in rules for v in VOTES}
        good = 0.0
        for row in patterns:
            p = model.probability(row)
            good += row["n"] * p
            for r in rules:
                sums[r, row[r]][0] += row["n"] * p
                sums[r, row[r]][1] += row["n"] * (1 - p)
        chances = {}
        for (r, v), (g, b) in sums.items():
            g, b = g / (good + prior[0]), b / (total - good + prior[1])
            chances[r, v] = (min(g, b), b) if v == -1 else (g, min(g, b)) if v == 1 else (g, b)
        model = VoteModel(rules, min(0.95, max(0.05, good / total)), chances)
    return model


def judge(docs: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Per document its counts, every rule's vote and ``quality``, the posterior probability.

    Returns one row per input row with ``doc_id``, the counts, ``votes`` (a
    struct) and ``quality``; other columns of the input play no part. Empty
    tables give empty results, repeated rows equal ones.
    """
    rules = rules or default_rules()
    counted = stored(measured(docs), "quality-counts")
    voted = counted.select("*", *[v.alias(r) for r, v in rules.items()])
    model = fit_votes(voted, list(rules))
    return voted.select("doc_id", *COUNTS, F.struct(*rules).alias("votes"), model.posterior().alias("quality"))


def quality_rules_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, hard failures and the verdict for every document.

    Texts under 50 words, or with more than half of their words in repeated
    3-word windows, fail whatever the votes say.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judge(table(spark, folder, "documents")).select(
        "doc_id", *COUNTS, failed.alias("base_failed"),
        (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality", "votes")
