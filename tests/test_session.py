"""Session helpers: the shared work folder, lineage cuts and literals."""

from __future__ import annotations

import datetime as dt

from sitepulse.session import checkpoint_root, cut_lineage, run_folder
from sitepulse.sources.tables import timestamp_literal
from tests.compare import rows_of


def test_run_folders_live_below_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a.startswith(root + "/sitepulse/job-") and a != b


def test_cut_lineage_keeps_rows_and_drops_the_plan(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS k").groupBy("k").count()
    cut = cut_lineage(df)
    assert rows_of(cut) == rows_of(df)
    plan = cut._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" not in plan


def test_timestamp_literal_accepts_text_dates_and_datetimes(spark):
    row = spark.range(1).select(
        timestamp_literal("2024-07-01T00:00:00").alias("a"),
        timestamp_literal(dt.date(2024, 7, 1)).alias("b"),
        timestamp_literal(dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)).alias("c")).first()
    assert row.a == row.b == row.c == dt.datetime(2024, 7, 1)
