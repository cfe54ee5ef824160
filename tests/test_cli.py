"""Command line: running a job over a tables folder and the schema gate's exit status."""

from __future__ import annotations

import tempfile

from haulkpi.__main__ import main
from haulkpi.plans import jobs


def test_schema_gate_exit_status(spark, sf001):
    failing = jobs.schema_check(spark, sf001).where("NOT passed").count()
    assert main(["schema_check", sf001]) == (1 if failing else 0)


def test_job_writes_output(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-") + "/plant"
    assert main(["plant_ops_daily", sf001, "--as-of", "2026-07-01", "--output", out]) == 0
    assert spark.read.parquet(out).count() == jobs.plant_ops_daily(spark, sf001).count()
