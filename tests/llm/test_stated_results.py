"""Tests for corpus jobs against their DuckDB reference queries."""

import pytest

from tallyrank.llm import jobs, jobs_sql
from tests.comparison import assert_matches_sql

REFERENCE_SQL_BY_JOB = {
    jobs.contamination_report: jobs_sql.CONTAMINATION_REPORT,
    jobs.near_duplicate_classes: jobs_sql.NEAR_DUPLICATE_CLASSES,
}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_job_matches_reference_sql(spark, generated_tables, job):
    data_dir = str(generated_tables / "sf0.01")
    assert_matches_sql(job(spark, data_dir), REFERENCE_SQL_BY_JOB[job], data_dir)
