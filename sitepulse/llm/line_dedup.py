"""Removal of lines that many documents share, such as menus and notices.

Every document's lines are normalised and hashed, documents are counted per
hash, and lines over the threshold leave all documents but one. The texts
themselves are shuffled once, for the final reassembly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.columns import BLANKS, ascii_lower, row_key, table

# A line that a third of all documents hold is looked up by this many tasks.
SPREAD = 16


def _keys(text: Column) -> Column:
    """Per line of the text its normalised form: outer white space gone, A-Z in lower case."""
    return F.transform(F.split(ascii_lower(text), "\n", -1), lambda x: F.trim(x, F.lit(BLANKS)))


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold.

    Lines are compared without outer white space and with A-Z in lower case;
    those under ``min_chars`` characters always stay. A shared line stays only
    in the document with the largest ``doc_id``, all its repeats there
    included. ``text`` is replaced, and ``n_lines`` and ``n_dropped`` are set
    (columns of those names in the input are overwritten).

    A null text counts as one empty line and comes back empty. Each row is a
    document: exact repeats of a row count separately and fare alike. A null
    ``doc_id`` never keeps a shared line. An empty table stays empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select(row_key("doc_id", "text").alias("row"), "doc_id", _keys(text).alias("keys"))
    long_enough = F.char_length("key") >= min_chars
    shared = (
        keyed.select("doc_id", F.explode(F.array_distinct("keys")).alias("key"))
        .where(long_enough)
        .groupBy(F.md5("key").alias("line"))
        .agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
        .where(F.col("n") >= min_docs)
        .select("line", "keeper", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")))
    lines = (
        keyed.select("row", "doc_id", F.posexplode("keys").alias("pos", "key"))
        .where(long_enough)
        .select("row", "doc_id", "pos", F.md5("key").alias("line"),
                F.pmod(F.hash("row"), F.lit(SPREAD)).alias("part")))
    dropped = (
        lines.join(shared, ["line", "part"])
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("row").agg(F.collect_set("pos").alias("gone")))
    rows = docs.select(row_key("doc_id", "text").alias("row"), F.struct(*docs.columns).alias("doc"))
    parts = F.split(F.coalesce(F.col("doc.text"), F.lit("")), "\n", -1)
    joined = rows.join(dropped, "row", "left").select("doc", "gone", parts.alias("parts"))
    stay = F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), F.col("gone"))
    kept = F.when(F.col("gone").isNull(), F.coalesce(F.col("doc.text"), F.lit(""))).otherwise(
        F.array_join(F.transform(stay, lambda i: F.get("parts", i)), "\n"))
    # Documents keep their columns in a struct up to here, so these may have any names.
    done = joined.select("doc", kept.alias("kept"), F.size("parts").cast("long").alias("size"),
                         F.coalesce(F.array_size("gone"), F.lit(0)).cast("long").alias("less"))
    return done.select(
        *[F.col("doc").getField(c).alias(c) for c in docs.columns if c not in ("text", "n_lines", "n_dropped")],
        F.col("kept").alias("text"), F.col("size").alias("n_lines"), F.col("less").alias("n_dropped"))


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many of them went, and a digest of the text that stays."""
    return drop_shared_lines(table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
