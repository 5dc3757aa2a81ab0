"""Catalog table sink (Hive metastore or the session catalog)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if absent, optionally at an explicit shared location."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def write_table(df: DataFrame, name: str, mode: str = "append",
                partition_by: list[str] | None = None) -> None:
    """Append ``df`` to the catalog table ``name``, creating it when absent.

    Column names and types are kept; a second append doubles the rows.
    """
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def write_bucketed(df: DataFrame, name: str, keys: list[str], buckets: int, partition: str) -> None:
    """Put ``df`` into the table ``name``, whose rows lie in ``buckets`` by a hash of ``keys``.

    Tables with equal numbers of buckets join and group by their keys without
    a shuffle. Partitions that ``df`` has rows for are replaced, so a load can
    be repeated; others stay. An existing table keeps its number of buckets.
    """
    spark = df.sparkSession
    # The partition column comes last in a stored table.
    rows = df.select(*[c for c in df.columns if c != partition], partition)
    if not spark.catalog.tableExists(name):
        # The table keeps the option, and later writes heed it.
        rows.limit(0).write.format("parquet").option("partitionOverwriteMode", "dynamic").partitionBy(
            partition).bucketBy(buckets, *keys).saveAsTable(name)
    # Dealt out like the buckets, rows make one file for each.
    rows.repartition(buckets, *keys).write.mode("overwrite").insertInto(name)
