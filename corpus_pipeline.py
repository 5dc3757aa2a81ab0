"""From raw documents to a training mix, in five stages.

Every stage reads what the one before it kept and wrote. All but the last
return the columns they were given; rows with null texts or ids pass through
wherever a stage has nothing against them, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.columns import stored, table, without
from sitepulse.llm.decontaminate import find_contamination
from sitepulse.llm.line_dedup import drop_shared_lines
from sitepulse.llm.quality_model import fit, held_out, reject_low_quality
from sitepulse.llm.similar_documents import group_similar
from sitepulse.llm.source_mix import mix_sources


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return reject_low_quality(docs, fit(docs, table(spark, folder, "labels").where(~held_out())))


def shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    kept = drop_shared_lines(docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Exact repeats of a row are one document.
    """
    copies = group_similar(docs).where("component_id != doc_id")
    return without(docs, copies).dropDuplicates(["doc_id", "text"])


def benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that copy little or nothing from the benchmark."""
    return without(docs, find_contamination(docs, table(spark, folder, "benchmark")).where("contaminated"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the mix takes, with the words taken of each and the slot it first appears in."""
    taken = mix_sources(docs).where("taken > 0").groupBy("doc_id", "text_hash").agg(
        F.max("size").alias("size"), F.max("taken").alias("taken"), F.min("first_slot").alias("first_slot"))
    # Documents travel as structs, so their columns may have any names.
    whole = docs.select(F.struct(*docs.columns).alias("doc"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("doc.text") == F.col("text_hash"))
    rest = [c for c in docs.columns if c not in ("size", "taken", "first_slot")]
    return whole.join(taken, same).select(
        *[F.col("doc").getField(c).alias(c) for c in rest], "size", "taken", "first_slot")


STAGES = [
    ("quality classifier", quality),
    ("line dedup", shared_lines),
    ("near-duplicate documents", near_duplicates),
    ("benchmark decontamination", benchmarks),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
