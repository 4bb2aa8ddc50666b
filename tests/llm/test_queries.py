"""All queries: from the command line, with tasks that fail, and without unscalable joins."""

import pytest

from ledgerlift.llm import queries
from ledgerlift.llm.__main__ import main
from ledgerlift.sources import scratch
from tests.comparison import assert_same_rows, physical_plan
from tests.faults import fail_first_attempt


@pytest.mark.parametrize("query", queries.QUERIES)
def test_retried_tasks_and_other_partitions_change_nothing(
    spark, small_dir, tmp_path, monkeypatch, query
):
    main([query.__name__, small_dir, str(tmp_path / "undisturbed")])
    read_table = queries.read_table
    measured = scratch.measured
    plans = []

    def failing_after_writing(rows, metrics, write):
        plans.append(physical_plan(rows))
        return measured(fail_first_attempt(rows), metrics, write)

    monkeypatch.setattr(
        queries, "read_table", lambda *place: read_table(*place).repartition(2)
    )
    monkeypatch.setattr(scratch, "measured", failing_after_writing)
    result = scratch.materialize(query(spark, small_dir))
    assert_same_rows(result, spark.read.parquet(str(tmp_path / "undisturbed")))
    assert not [plan for plan in plans if "Cartesian" in plan or "NestedLoop" in plan]
