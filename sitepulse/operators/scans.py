"""Running totals over a sorted table, with the rows split over tasks wherever that is even.

A task adds up its own stretch of the order. What a stretch carries over into
the next one takes a single row for each task, so a group may be as large as
the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.session import stored


def _totals(group: str | None, add: list[str], xor: list[str]):
    """Turns the sorted rows of a task into running totals, which start anew with each group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, carried, row = None, dict.fromkeys([*add, *xor], 0), 0
        for batch in batches:
            n = len(batch)
            if not n:
                continue
            keys = batch.column(group).to_numpy(zero_copy_only=False) if group else np.zeros(n, np.int64)
            new = np.r_[row == 0 or keys[0] != last, keys[1:] != keys[:-1]]
            start = np.maximum.accumulate(np.where(new, np.arange(n), -1))
            columns = dict(zip(batch.schema.names, batch.columns))
            for c in (*add, *xor):
                own = columns[c].to_numpy()
                total = np.cumsum(own) if c in add else np.bitwise_xor.accumulate(own)
                before = np.where(start > 0, total[start - 1], 0)
                before[start < 0] = -carried[c] if c in add else carried[c]
                total = total - before if c in add else total ^ before
                columns[c], carried[c] = pa.array(total), int(total[-1])
            last = keys[-1]
            yield pa.RecordBatch.from_pydict(columns | {"place_": pa.array(np.arange(row, row + n))})
            row += n

    return run


def running_totals(df: DataFrame, group: str | None, order: list[str], add: list[str] = (),
                   xor: list[str] = ()) -> DataFrame:
    """``df`` with the columns ``add`` and ``xor`` replaced by their totals up to and including each row.

    Totals follow ``order``, nulls first, and start anew for each value of the
    column ``group``, which must not be null; without it there is one
    order over all rows. Rows equal in ``order`` follow each other in any
    order. Columns to add up are longs without nulls.
    """
    keys, sums = [*([group] if group else []), *order], [*add, *xor]
    longs = df.withColumns({c: F.col(c).cast("long") for c in sums})
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in longs.schema)
    rows = stored(
        longs.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(
            _totals(group, list(add), list(xor)), f"{fields}, place_ long").withColumn("task_", F.spark_partition_id()),
        "running-totals")
    # One row for each task: its first and last group, and the totals at its end.
    first = F.col(group) if group else F.lit(0).cast("long")
    ends = rows.groupBy("task_").agg(
        F.min(first).alias("first"), F.max_by(F.struct(first.alias("last"), *sums), "place_").alias("end")).orderBy("task_")
    carried, last, offsets = dict.fromkeys(sums, 0), None, []
    for e in ends.collect():
        goes_on = e["first"] == last
        if goes_on:
            offsets.append((e["task_"], e["first"], *[carried[c] for c in sums]))
        for c in sums:
            held = carried[c] if goes_on and e["end"]["last"] == e["first"] else 0
            carried[c] = e["end"][c] + held if c in add else e["end"][c] ^ held
        last = e["end"]["last"]
    names = {c: f"{c}_before_" for c in sums}
    more = df.sparkSession.createDataFrame(
        offsets, ", ".join(["task_ int", f"group_ {rows.select(first).dtypes[0][1]}", *[f"`{n}` long" for n in names.values()]]))
    joined = rows.join(F.broadcast(more), (rows["task_"] == more["task_"]) & (first == F.col("group_")), "left")
    before = {c: F.coalesce(F.col(n), F.lit(0)) for c, n in names.items()}
    return joined.select(*[
        F.col(c) + before[c] if c in add else F.col(c).bitwiseXOR(before[c]) if c in xor else rows[c]
        for c in df.columns]).toDF(*df.columns)
