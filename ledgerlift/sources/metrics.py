"""Metrics collected while a DataFrame is written."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, Observation


def measured(
    rows: DataFrame, metrics: dict[str, Column], write: Callable[[DataFrame], None]
) -> dict[str, Any]:
    """Run `write` and return `metrics` aggregated over the written rows in the same pass.

    `write` must not shuffle. This keeps the observation in the job's final stage, where Spark
    counts each task's metrics exactly once, even if the task is retried.
    """
    if not metrics:
        write(rows)
        return {}
    observation = Observation()
    write(
        rows.observe(observation, *[expr.alias(name) for name, expr in metrics.items()])
    )
    return observation.get
