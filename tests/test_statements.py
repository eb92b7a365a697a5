"""Test that every job with a reference SQL query returns the same rows as that query in DuckDB."""

import re

import pytest

from shopmood.cli import JOBS
from shopmood.plans.statements import SQL_DIR
from shopmood.sources.schemas import ITEMS, PAYMENTS, REVIEWS
from tests import marketplace
from tests.job_runs import run_jobs, get_selected_jobs
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    session_settings,
    run_reference_query,
    write_tables,
)

JOBS_WITH_REFERENCE_SQL = sorted(
    JOBS.keys() & {path.stem for path in SQL_DIR.rglob("*.sql")}
)
UNSCALABLE_PLAN_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|BatchEvalPython|collect_list|collect_set|percentile"
)


def assert_matches_reference_query(runs, job_name, folder):
    rows, plans = runs[job_name].result()
    # fact_payment_mix may use collect_list: the list is its output, with one entry per payment method for each customer.
    assert set(UNSCALABLE_PLAN_PATTERN.findall("".join(plans))) == (
        {"collect_list"} if job_name == "fact_payment_mix" else set()
    )
    assert_same_rows(rows, run_reference_query(folder, job_name))


@pytest.fixture(scope="module")
def sample_runs(request, spark, sample_dir):
    return run_jobs(spark, get_selected_jobs(request), sample_dir)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_on_sample_data(sample_runs, sample_dir, name):
    assert_matches_reference_query(sample_runs, name, sample_dir)


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    """A separate copy of the edge-case tables, so features cached without hot keys are not reused."""
    return write_tables(
        tmp_path_factory.mktemp("hot"), marketplace.make_edge_case_tables()
    )


@pytest.fixture(scope="module")
def hot_runs(request, spark, hot_dir):
    with session_settings(spark, LARGE_SCALE_CONF):
        return run_jobs(spark, get_selected_jobs(request), hot_dir)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_on_edge_case_data_with_hot_keys(hot_runs, hot_dir, name):
    assert_matches_reference_query(hot_runs, name, hot_dir)


def test_job_that_builds_subset_of_master_columns(spark, awkward_dir):
    assert_matches_reference_query(
        run_jobs(spark, ["satisfaction_kpis"], awkward_dir),
        "satisfaction_kpis",
        awkward_dir,
    )


@pytest.fixture(scope="module")
def hollow_dir(tmp_path_factory):
    """Marketplace data with an empty payments table and all-null review scores and prices."""
    tables = marketplace.make_edge_case_tables(orders=30)
    tables[PAYMENTS] = []
    tables[REVIEWS] = [review | {"review_score": None} for review in tables[REVIEWS]]
    tables[ITEMS] = [item | {"price": None} for item in tables[ITEMS]]
    return write_tables(tmp_path_factory.mktemp("hollow"), tables)


@pytest.fixture(scope="module")
def hollow_runs(request, spark, hollow_dir):
    return run_jobs(spark, get_selected_jobs(request), hollow_dir)


@pytest.mark.parametrize(
    "name",
    [
        "source_profile_report",
        "validate_source_tables",
        "satisfaction_kpis",
        "describe_master",
        "box_stats",
        "master_histograms",
        "top_correlation_matrix",
        "preprocess_master_table",
        "encode_payment_features",
    ],
)
def test_job_on_empty_tables_and_null_columns(hollow_runs, hollow_dir, name):
    assert_matches_reference_query(hollow_runs, name, hollow_dir)
