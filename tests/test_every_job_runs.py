"""Every job runs to the end over the dirty table set (nulls, repeated rows
and repeated keys), so no bad value can stop a job."""

import pytest

from tiffin import cli

JOBS = sorted(cli.jobs())


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_over_dirty_tables(spark, odd, name):
    df = cli.jobs()[name](spark, odd)
    df.write.format("noop").mode("overwrite").save()
    assert df.columns
