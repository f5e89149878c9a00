"""Check that every job with a reference SQL query matches DuckDB's result for that query."""

from tests.support import assert_matches_sql, parametrize_jobs, sql_of
from yearbook.jobs import all_jobs
from yearbook.plans.reports import report_payload

JOBS = all_jobs().values()


@parametrize_jobs(*filter(sql_of, JOBS))
def test_result_matches_reference_sql(job, result, data_dir):
    assert_matches_sql(result, sql_of(job), data_dir)


@parametrize_jobs(*JOBS, tables=["empty"])
def test_empty_input_returns_empty_result(job, result):
    assert len(result) == (job is report_payload)
