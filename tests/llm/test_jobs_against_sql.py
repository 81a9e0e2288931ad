"""Tests that compare the exact corpus jobs with their DuckDB reference queries."""

from __future__ import annotations

import pytest

from tests.compare import assert_matches_sql
from tillmark.llm import jobs, jobs_sql

JOBS_WITH_SQL = [job for job in jobs.JOBS if hasattr(jobs_sql, job.__name__.upper())]


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, corpus_dir, job):
    assert_matches_sql(
        job(spark, corpus_dir), getattr(jobs_sql, job.__name__.upper()), corpus_dir
    )
