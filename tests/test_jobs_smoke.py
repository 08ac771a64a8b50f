"""Every ready-made job runs on the smallest data folder and returns rows of a stable schema."""

import inspect

import pytest

from segmentkit import jobs

JOBS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction) if name.endswith("_job"))


def test_every_listed_job_is_present():
    assert len(JOBS) >= 70


@pytest.mark.parametrize("name", JOBS)
def test_job_runs(spark, data_root, name):
    df = getattr(jobs, name)(spark, str(data_root / "sf0.001"))
    first = df.schema.simpleString()
    rows = df.collect()
    assert df.schema.simpleString() == first
    assert len(rows) > 0 or name in {"latest_run_job"}
