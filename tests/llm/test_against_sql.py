"""Check that corpus jobs with a reference SQL query return exactly the same rows as the query."""

import pytest

from siltbed.llm import jobs, jobs_sql
from tests.support.results import assert_same_rows, sql_rows

SQL_BY_JOB = {
    jobs.archived_pages: jobs_sql.ARCHIVED_PAGES,
    jobs.near_duplicates: jobs_sql.NEAR_DUPLICATES,
    jobs.repeated_passages: jobs_sql.REPEATED_PASSAGES,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, sample_dir, job):
    assert_same_rows(job(spark, sample_dir), sql_rows(sample_dir, SQL_BY_JOB[job]))
