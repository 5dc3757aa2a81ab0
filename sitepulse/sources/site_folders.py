"""Site folders of XML files whose tables, attributes and line breaks nobody declared.

A record is a ``<row .../>`` element, wherever its lines break. Text is
therefore cut at each ``<`` instead of at line ends: Spark reads files that
way directly, split over tasks, and lines that are already in a table are
joined up again first. Attribute names and the narrowest type that fits each of
them come from one aggregation over all records; a bad record affects no other.
"""

from __future__ import annotations

from collections.abc import Iterator
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.operators.scans import running_totals
from sitepulse.session import stored

# Column types by preference, and what a value of each looks like.
TYPES = {
    "bigint": r"\A-?[0-9]+\z",
    "double": r"\A-?[0-9]+(\.[0-9]+)?\z",
    "boolean": r"\A(?i:true|false)\z",
    "timestamp_ntz": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z",
}
_RECORD = r"\Arow[ \t\r\n]"


def records_in_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """The records of XML files as ``site``, ``file_path`` and ``record``; the site is the file's folder."""
    return spark.read.option("lineSep", "<").text(paths).where(F.col("value").rlike(_RECORD)).select(
        F.element_at(F.split("_metadata.file_path", "/"), -2).alias("site"),
        F.col("_metadata.file_path").alias("file_path"), F.concat(F.lit("<"), "value").alias("record"))


def records_in_lines(lines: DataFrame) -> DataFrame:
    """The same from a table of raw lines with ``file_path``, ``line_no``, ``line`` and ``site``.

    Counting the ``<`` up to each line tells which record its pieces belong to,
    so no task has to hold a file.
    """
    counted = running_totals(
        lines.dropDuplicates(["file_path", "line_no"]).select(
            "site", "file_path", "line_no", "line", (F.size(F.split("line", "<")) - 1).alias("opened")),
        "file_path", ["line_no"], add=["opened"])
    pieces = F.split("line", "<")
    cut = counted.select("site", "file_path", "line_no", (F.col("opened") - F.size(pieces) + 1).alias("before"),
                         F.posexplode(pieces).alias("place", "piece")).withColumn("number", F.col("before") + F.col("place"))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "piece"))), lambda x: x["piece"]), "\n")
    # Number 0 is what stands before the first element of a file.
    return cut.where("number > 0").groupBy("site", "file_path", "number").agg(joined.alias("value")).where(
        F.col("value").rlike(_RECORD)).select("site", "file_path", F.concat(F.lit("<"), "value").alias("record"))


def attributes(record: str) -> list[tuple[str, str]] | None:
    """The attributes of a record by name, or null if it isn't a single well-formed XML element."""
    found: list[dict] = []
    parser = expat.ParserCreate("utf-8")
    parser.StartElementHandler = lambda _, held: found.append(held)
    try:
        parser.Parse(record.strip(" \t\r\n").encode("utf-8", "surrogatepass"), True)
    except expat.ExpatError:
        return None
    return sorted(found[0].items()) if record.rstrip(" \t\r\n").endswith("/>") else None


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.map_(pa.string(), pa.string())
    for batch in batches:
        held = pa.array([attributes(r) for r in batch.column("record").to_pylist()], kind)
        yield pa.RecordBatch.from_arrays([*batch.columns, held], [*batch.schema.names, "held"])


def parse_records(records: DataFrame) -> DataFrame:
    """Adds ``table_name`` (the file's name) and ``held``, a map of attributes, null for malformed records."""
    parsed = records.select("site", "file_path", "record").mapInArrow(
        _parse, "site string, file_path string, record string, held map<string,string>")
    name = F.regexp_replace(F.element_at(F.split("file_path", "/"), -1), r"\.xml\z", "")
    return parsed.withColumn("table_name", name)


def _typed(value: Column, kind: str) -> Column:
    return value if kind == "string" else F.when(value != "", value).try_cast(kind)


def find_columns(rows: DataFrame) -> DataFrame:
    """The attributes of each table and the first type that fits all their values, empty ones aside."""
    value = F.col("value")
    # Empty values give null, which bool_and passes over.
    fits = [F.bool_and(F.when(value != "", value.rlike(pattern) & value.try_cast(kind).isNotNull())).alias(kind)
            for kind, pattern in TYPES.items()]
    found = rows.select("table_name", F.explode("held").alias("column_name", "value")).groupBy(
        "table_name", "column_name").agg(*fits)
    kind = F.coalesce(*[F.when(F.col(k), F.lit(k)) for k in TYPES], F.lit("string"))
    return found.select("table_name", "column_name", kind.alias("column_type"))


def stored_name(name: str, earlier: list[str]) -> str:
    """A column's name in its stored table. Names that differ only in case from an ``earlier`` one get a number."""
    taken, n, out = {e.lower() for e in earlier}, 1, name
    while out.lower() in taken:
        n += 1
        out = f"{name}_{n}"
    return out


def load_site_folders(records: DataFrame, target: str) -> DataFrame:
    """Write a typed table for each file name of ``records``; return the columns found.

    ``target`` is a new folder. Tables lie at ``<target>/<table_name>`` with ``site``, ``file_path`` and a
    column for each attribute that any site has, null where it is absent;
    malformed records lie at ``<target>/_malformed``. Records of a file
    that are equal in all attributes, in any order, are one row. Empty values
    are null except in columns of text. Returns ``table_name``,
    ``column_name``, ``column_type``, ``filled`` (rows with a value) and
    ``distinct_values``.
    """
    parsed = stored(parse_records(records), "records")
    parsed.where("held is null").select("site", "file_path", "record").write.parquet(f"{target}/_malformed")
    same = F.md5(F.to_json("held"))
    rows = stored(parsed.where("held is not null").withColumn("same", same).dropDuplicates(["file_path", "same"]).select(
        "table_name", "site", "file_path", "held"), "distinct-records")
    columns = stored(find_columns(rows), "found-columns")
    # One row for each column of the tables.
    tables: dict[str, list] = {}
    for c in columns.orderBy("table_name", "column_name").collect():
        tables.setdefault(c["table_name"], []).append(c)
    for table, found in tables.items():
        names = ["site", "file_path"]
        selected = [F.col(n) for n in names]
        for c in found:
            names.append(stored_name(c["column_name"], names))
            selected.append(_typed(F.col("held")[c["column_name"]], c["column_type"]).alias(names[-1]))
        rows.where(F.col("table_name") == table).select(*selected).write.parquet(f"{target}/{table}")
    # Equal values of a type may be written in different ways.
    value, kind = F.col("value"), F.col("column_type")
    canonical = F.coalesce(*[F.when(kind == k, _typed(value, k).cast("string")) for k in TYPES],
                           F.when(kind == "string", value))
    values = rows.select("table_name", F.explode("held").alias("column_name", "value")).join(
        columns, ["table_name", "column_name"]).groupBy("table_name", "column_name", "column_type", canonical.alias("typed")).count()
    return values.groupBy("table_name", "column_name", "column_type").agg(
        F.coalesce(F.sum(F.when(F.col("typed").isNotNull(), F.col("count"))), F.lit(0)).alias("filled"),
        F.count("typed").alias("distinct_values"))
