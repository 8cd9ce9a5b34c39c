"""Check that every job with reference SQL matches its results on regular, edge-case and empty tables."""

import uuid

import pytest

from holdshort.cli import discover_jobs
from holdshort.jobs.airport import Airport
from holdshort.jobs.statements import build_statement, find_statement_files
from holdshort.plans.maps import vertices
from tests.support import assert_job_matches_sql, data_folder

# File loaders are tested here using tables that mirror their input files.
LOAD_JOBS = {
    "zone_files_load": lambda spark, data_dir: vertices(
        Airport(spark, data_dir).zones, "ring"
    ),
    "aircraft_types_load": lambda spark, data_dir: Airport(
        spark, data_dir
    ).aircraft_types,
    "forecast_table_build": lambda spark, data_dir: Airport(spark, data_dir).forecasts,
    "runway_plans_build": lambda spark, data_dir: Airport(spark, data_dir).runway_plans,
    "run_results_load": lambda spark, data_dir: Airport(spark, data_dir).run_results,
}
JOBS_WITH_REFERENCE_SQL = {
    name: job for name, job in discover_jobs().items() if name in find_statement_files()
} | LOAD_JOBS


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(spark, name, awkward_dir, empty_dir):
    assert_job_matches_sql(
        spark,
        JOBS_WITH_REFERENCE_SQL[name],
        build_statement(name),
        [data_folder("sf0.001"), awkward_dir, empty_dir],
    )
