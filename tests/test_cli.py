"""The command-line runner knows every job and writes a job's result."""

import os

from tiffin import cli
from tiffin.plans import history


def test_every_plan_job_is_runnable_by_name():
    names = cli.jobs()
    assert {"total_revenue", "raw_to_wide_orders", "assemble_orders", "verify_latest_orders"} <= set(names)
    assert all(callable(fn) for fn in names.values())


def test_writes_the_result(spark, sf001, scratch):
    out = os.path.join(scratch, "revenue")
    assert cli.main(["total_revenue", sf001, "--output", out]) == 0
    assert spark.read.parquet(out).collect() == history.total_revenue(spark, sf001).collect()


def test_lists_jobs(capsys):
    assert cli.main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "total_revenue" in out and "raw_to_wide_orders" in out
