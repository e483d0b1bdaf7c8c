"""Test that corpus job results are unaffected by repeated loss of shuffle outputs and cached blocks."""

import pytest

from terrasift.llm import jobs, jobs_sql
from tests.executor_loss import losing_executors
from tests.helpers import assert_matches_sql, assert_same_rows, collect_tuples

SQL_BY_JOB = {
    jobs.group_near_duplicates: jobs_sql.NEAR_DUPLICATE_GROUPS_SQL,
    jobs.group_spellings: jobs_sql.SPELLING_GROUPS_SQL,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_grouping_jobs_match_reference_sql_under_executor_loss(spark, sample_dir, job):
    with losing_executors(spark):
        assert_matches_sql(job(spark, sample_dir), SQL_BY_JOB[job], sample_dir)


def test_whitening_counts_every_vector_once(spark, sample_dir):
    baseline_rows = collect_tuples(jobs.whiten_embeddings(spark, sample_dir))
    with losing_executors(spark, every_jobs=1):
        assert_same_rows(
            collect_tuples(jobs.whiten_embeddings(spark, sample_dir)), baseline_rows
        )
