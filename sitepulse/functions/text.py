"""Text expressions over post bodies, titles, tags and comments.

All of them are built-in Spark expressions (JVM-side, inside whole-stage
codegen) except Unicode NFKC normalisation, which Spark lacks and which
runs as a vectorised pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

# A tag: '<', then the fewest characters that are neither '>' nor a line
# feed, then '>'. Excluding '>' makes the greedy class stop at the first
# '>', which is the shortest match; only '\n' ends a line here, so '\r' and
# Unicode separators inside a tag still match.
TAG_PATTERN = "<[^>\n]*>"

# Separators of both tag-list formats: "<a><b>" and "|a|b|".
TAG_LIST_SEPARATORS = "[<>|]"

# An @mention: '@' at the start or after white space, then a run of
# letters, digits or underscores.
MENTION_PATTERN = r"(?:^|(?<=[\s\p{Z}]))@([\p{L}\p{N}_]+)"

# Characters removed from the end of each title word before comparing.
WORD_TRAILING = ".,?!"


def strip_tags(col) -> Column:
    """Remove every HTML tag; text, entities and lone '<' stay. Null stays null."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, TAG_PATTERN, "")


def tag_array(col) -> Column:
    """Lower-cased, distinct, non-empty tag names of a tags string.

    Reads both the ``<a><b>`` and the ``|a|b|`` form; null gives an empty array.
    """
    c = F.col(col) if isinstance(col, str) else col
    parts = F.split(F.lower(c), TAG_LIST_SEPARATORS)
    names = F.filter(parts, lambda t: t != F.lit(""))
    return F.coalesce(F.array_distinct(names), F.array().cast("array<string>"))


def mentions(col) -> Column:
    """Distinct lower-cased @names mentioned in a comment text."""
    c = F.col(col) if isinstance(col, str) else col
    found = F.regexp_extract_all(c, F.lit(MENTION_PATTERN), 1)
    return F.array_distinct(F.transform(found, F.lower))


def _title_key(title: str | None) -> str | None:
    if title is None:
        return None
    key = " ".join(unicodedata.normalize("NFKC", title).lower().split())
    return key or None


def _title_words(title: str | None) -> list[str]:
    if title is None:
        return []
    words = (w.rstrip(WORD_TRAILING) for w in unicodedata.normalize("NFKC", title).lower().split())
    return sorted({w for w in words if w})


@pandas_udf(StringType())
def title_key(titles: pd.Series) -> pd.Series:
    """Title after NFKC, lower-casing, trimming and collapsing white space; empty gives null."""
    return titles.map(_title_key, na_action="ignore")


@pandas_udf(ArrayType(StringType()))
def title_words(titles: pd.Series) -> pd.Series:
    """Sorted distinct words of a title: NFKC, lower-cased, trailing .,?! removed."""
    return titles.map(lambda t: _title_words(t if isinstance(t, str) else None))
