"""Compare every job with an exact result against its DuckDB reference query on four datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_same_table, run_sql
from tillmark.jobs import (
    audits,
    audits_sql,
    deliveries,
    deliveries_sql,
    demand,
    demand_sql,
    inventory,
    inventory_sql,
    loyalty,
    loyalty_sql,
    recommendations,
    recommendations_sql,
    reports,
    reports_sql,
    sales,
    sales_sql,
    updates,
    updates_sql,
)
from tillmark.streaming import jobs as streams
from tillmark.streaming import jobs_sql as streams_sql

SQL_MODULES = {
    audits: audits_sql,
    deliveries: deliveries_sql,
    demand: demand_sql,
    inventory: inventory_sql,
    loyalty: loyalty_sql,
    recommendations: recommendations_sql,
    sales: sales_sql,
    updates: updates_sql,
    streams: streams_sql,
}

# Most SQL constants use the uppercased name of their job.
SQL_BY_JOB = {
    job: getattr(sql_module, name.upper())
    for module, sql_module in SQL_MODULES.items()
    for name, job in vars(module).items()
    if getattr(job, "__module__", None) == module.__name__
    and hasattr(sql_module, name.upper())
    if not name.startswith("_")
} | {
    recommendations.approx_similar_product_pairs: recommendations_sql.STRONG_PRODUCT_PAIRS,
    reports.export_dashboard_reports: reports_sql.HEADLINE_METRICS,
}

JOBS_REQUIRING_PRODUCT = (
    recommendations.similar_products,
    reports.export_dashboard_reports,
)

CASES = [
    pytest.param(job, data, id=f"{job.__name__}-{data}")
    for data in ("sample", "odd", "young", "empty")
    for job in SQL_BY_JOB
    if not (data == "empty" and job in JOBS_REQUIRING_PRODUCT)
]


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected cases concurrently, since a single small job leaves most cores idle."""

    def run_case(job, data_dir):
        result_df = job(spark.newSession(), data_dir)
        return (result_df.columns, result_df.collect()), run_sql(
            SQL_BY_JOB[job], data_dir
        )

    selected_cases = [
        (item.callspec.params["job"], item.callspec.params["data"])
        for item in request.session.items
        if item.function is test_job_matches_its_statement
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (job, data): pool.submit(run_case, job, request.getfixturevalue(f"{data}_dir"))
        for job, data in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("job", "data"), CASES)
def test_job_matches_its_statement(outcomes, job, data):
    actual, expected = outcomes[job, data].result()
    assert_same_table(actual, expected)
    if data == "sample":
        assert actual[1], "the comparison says little without rows"


@pytest.mark.parametrize("job", JOBS_REQUIRING_PRODUCT)
def test_unknown_product_raises_value_error(spark, empty_dir, job):
    with pytest.raises(ValueError, match="No product is named"):
        job(spark, empty_dir)
