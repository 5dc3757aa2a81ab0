"""Reports against their DuckDB reference SQL, on sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from sitepulse import jobs
from tests.compare import assert_same, duck


def test_integrity_limits_fail_the_load(spark, sf001, scratch):
    from sitepulse.plans.quality import IntegrityError
    report = jobs.integrity_report(spark, sf001, out=scratch)
    worst = report.where("check = 'posts_without_owner'").agg({"violations": "max"}).first()[0]
    assert worst > 0
    jobs.integrity_report(spark, sf001, out=scratch + "-ok", limits={"posts_without_owner": worst})
    with pytest.raises(IntegrityError):
        jobs.integrity_report(spark, sf001, out=scratch + "-bad", limits={"posts_without_owner": worst - 1})
