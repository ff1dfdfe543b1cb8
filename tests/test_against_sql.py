"""Each registered job against its SQL restatement in DuckDB, on the small and odd tables."""

import os

import pytest

from compare import diff
from regspan.plans import jobs
from regspan.plans.jobs_sql import JOB_SQL

# Jobs that apply many monthly updates are covered in test_history.py.
SLOW = {"updates_equal_backfill_check", "late_month_rebuild", "stream_request_lookup",
        "stream_snapshot_ingest"}
NAMES = sorted(n for n in JOB_SQL if n not in SLOW)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    d = diff(getattr(jobs, name)(spark, path), path, JOB_SQL[name])
    assert d is None, d
