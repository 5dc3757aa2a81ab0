"""The command line runs a job and stores its result."""

from __future__ import annotations

import os

from sitepulse import jobs
from sitepulse.__main__ import available_jobs, main
from tests.compare import rows_of


def test_cli_writes_result(spark, sf0001, scratch):
    out = os.path.join(scratch, "summary")
    main(["site_summary", sf0001, "--out", out])
    assert rows_of(spark.read.parquet(out)) == rows_of(jobs.site_summary(spark, sf0001))


def test_cli_passes_options(spark, sf0001, scratch):
    out = os.path.join(scratch, "top")
    main(["top_posters_per_site", sf0001, "--out", out, "--option", "k=3"])
    assert spark.read.parquet(out).agg({"rank": "max"}).first()[0] == 3


def test_cli_lists_every_job():
    assert {"user_activity", "stage_sites", "stream_user_activity"} <= set(available_jobs())
