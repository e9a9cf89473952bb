"""Tests that jobs match their SQL definitions and handle empty input tables."""

import re

import pytest

from tests.odd_tables import write_empty_tables
from tests.support import assert_matches_sql, executed_plan
from tillbook.jobs import discover_jobs
from tillbook.sql_definitions import load_sql_definition

JOBS = discover_jobs()
SQL_DEFINED_JOBS = [name for name, job in JOBS.items() if load_sql_definition(job)]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    write_empty_tables(folder)
    return str(folder)


@pytest.mark.parametrize("name", SQL_DEFINED_JOBS)
def test_matches_sql_definition_on_edge_cases(spark, odd_dir, name):
    result_df = JOBS[name](spark, odd_dir)
    assert_matches_sql(result_df, odd_dir, load_sql_definition(JOBS[name]))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python", executed_plan(result_df)
    )


@pytest.mark.parametrize("name", SQL_DEFINED_JOBS)
def test_matches_sql_definition_on_small_dataset(spark, small_dir, name):
    assert_matches_sql(
        JOBS[name](spark, small_dir), small_dir, load_sql_definition(JOBS[name])
    )


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables_yield_no_rows(spark, empty_dir, name):
    products = [row.product for row in JOBS[name](spark, empty_dir).collect()]
    assert products == (["Lamp"] if name == "catalog_mismatches" else [])
