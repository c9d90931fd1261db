"""Tests that each job with a reference SQL statement returns the same result as that statement."""

import re

import pytest

from lastword.jobs import JOBS
from lastword.statements import PACKAGE_DIR, load_sql
from tests.compare import assert_matches_sql, physical_plan

SQL_STATEMENT_NAMES = {path.stem for path in PACKAGE_DIR.glob("*/sql/*.sql")}


@pytest.mark.parametrize(
    "job", [job for job in JOBS if job.__name__ in SQL_STATEMENT_NAMES]
)
def test_job_matches_reference_sql(spark, any_source, job):
    result_df = job(spark, any_source)
    assert_matches_sql(result_df, load_sql(job.__name__), any_source)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", physical_plan(result_df)
    )
