"""Tests that every job with a reference SQL query matches it on typical, edge-case and empty tables."""

import pytest

from tabgrove.plans import (
    evaluation,
    evaluation_sql,
    preparation,
    preparation_sql,
    serving,
    serving_sql,
    steps,
    steps_sql,
    wide,
    wide_sql,
)
from tabgrove.streaming import census, census_sql
from tests.background import started
from tests.sql import assert_matches_sql

# Each reference SQL constant is named after its job, in uppercase.
JOBS = [
    pytest.param(job, getattr(sql_module, name.upper()), id=name)
    for job_module, sql_module in [
        (preparation, preparation_sql),
        (evaluation, evaluation_sql),
        (serving, serving_sql),
        (steps, steps_sql),
        (wide, wide_sql),
        (census, census_sql),
    ]
    for name, job in vars(job_module).items()
    if getattr(job, "__module__", None) == job_module.__name__
    and hasattr(sql_module, name.upper())
]

JOBS_WITH_LARGE_TABLE_PATHS = {
    "best_gain_threshold",
    "best_mcc_threshold",
    "boosting_missing_direction",
    "category_vocabulary",
    "encode_arrivals",
    "feature_cut_points",
    "feature_drift_by_month",
    "gini_best_splits",
    "index_categories",
    "roc_area",
    "stream_encoding_refresh",
    "stream_unseen_categories",
    "top_tenth_by_district",
}


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    """Start the jobs for the selected tests in the background and yield their futures."""
    selected_tests = [
        test
        for test in request.session.items
        if test.originalname == "test_job_matches_its_statement"
    ]
    jobs = [test.callspec.params["job"] for test in selected_tests]
    with started(
        spark, {job: lambda job=job: job(spark, data_dir).toArrow() for job in jobs}
    ) as futures:
        yield futures


@pytest.mark.parametrize(("job", "statement"), JOBS)
def test_job_matches_its_statement(results, data_dir, job, statement):
    assert_matches_sql(results[job].result(), data_dir, statement)


@pytest.mark.parametrize(
    ("job", "statement"), [job for job in JOBS if job.id in JOBS_WITH_LARGE_TABLE_PATHS]
)
def test_job_matches_its_statement_on_large_table_path(
    spark, awkward_dir, as_if_large, job, statement
):
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, statement)
