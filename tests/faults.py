"""Helpers for injecting job and task failures and inspecting the files left behind."""

from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, expr, raise_error, when

INJECTED_FAILURE_MESSAGE = "stopped by the test"


def expect_injected_failure():
    """Return a context manager asserting that the block raises the injected failure."""
    return pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE)


def fail_on_matching_row(df, column: str, condition: str):
    """Return a DataFrame that raises when `column` is evaluated on a row matching `condition`."""
    value = when(expr(condition), raise_error(INJECTED_FAILURE_MESSAGE)).otherwise(
        col(column)
    )
    return df.withColumn(column, value)


def fail_first_attempt(df):
    """Return a DataFrame whose tasks fail their first attempt after emitting all their rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    return df.mapInArrow(yield_then_fail, df.schema)


@contextmanager
def stopping_at(owner, method: str, call: int = 1, after: bool = False):
    """Inject a failure before (or `after`) a method's n-th call and assert the block raises it."""
    original, calls = getattr(owner, method), []

    def fail_on_nth_call(*args, **kwargs):
        calls.append(args)
        if len(calls) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, expect_injected_failure():
        patch.setattr(owner, method, fail_on_nth_call)
        yield


def list_data_files(directory) -> set[Path]:
    """List Parquet files recursively, including those in hidden subdirectories."""
    return set(Path(directory).rglob("*.parquet"))
