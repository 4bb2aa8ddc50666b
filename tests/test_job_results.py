"""Tests that compare each job's output against its reference SQL query, where one exists."""

import pytest

from ledgerlift.jobs import JOBS
from tests.comparison import assert_matches_sql, physical_plan, sql_file_path

JOBS_WITH_SQL = [name for name, job in JOBS.items() if sql_file_path(job).exists()]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in JOBS_WITH_SQL]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_typical_data(spark, small_dir, name):
    assert_matches_sql(JOBS[name](spark, small_dir), JOBS[name], small_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_without_auto_broadcast(
    spark, odd_dir, no_broadcast, name
):
    result = JOBS[name](spark, odd_dir)
    assert_matches_sql(result, JOBS[name], odd_dir)
    assert not [node for node in UNSCALABLE_OPERATORS if node in physical_plan(result)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(JOBS[name](spark, empty_dir), JOBS[name], empty_dir)


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_estimates_and_models_return_no_rows_for_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
