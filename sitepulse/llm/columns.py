"""Column helpers shared by the corpus jobs."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.session import stored

# The ASCII white space that separates words: blank, tab, line feed,
# vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, so that other alphabets stay as written."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """The words of a text between ASCII white space; null and blank texts have none."""
    bare = F.trim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(
        F.split(bare, r"[\x20\x09-\x0D]+"))


def count_words(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def row_key(*cols: str) -> Column:
    """A 128-bit digest of the given columns; rows equal in them share it, nulls included."""
    parts = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("-")) for c in cols]
    return F.md5(F.concat_ws("\x1f", *parts))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def without(docs: DataFrame, ids: DataFrame, small_rows: int = 1_000_000) -> DataFrame:
    """``docs`` less the rows whose ``doc_id`` is in ``ids``; rows without an id stay.

    Up to ``small_rows`` ids are broadcast, so that texts needn't be shuffled.
    """
    ids = stored(ids.select("doc_id").where("doc_id is not null").distinct(), "dropped-ids")
    return docs.join(F.broadcast(ids) if ids.count() <= small_rows else ids, "doc_id", "left_anti")
