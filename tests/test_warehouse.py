"""Tests for warehouse reads and writes, using the Derby database embedded in Spark's JVM."""

import json
import math

import pytest

from ledgerlift import cli
from tests.odd_tables import at

START = at("2025-03-09 02:30:00.000001")
LONG_NAME = "Zoë 😀 " * 8000


@pytest.fixture
def settings(tmp_path):
    return {"url": f"jdbc:derby:memory:{tmp_path.name};create=true"}


@pytest.fixture
def settings_file(settings, tmp_path):
    path = tmp_path / "connection.json"
    path.write_text(json.dumps(settings))
    return path


def test_parallelism_is_rejected_for_non_jdbc_connectors(
    spark, settings_file, tmp_path, caplog
):
    command = f"extract --warehouse {settings_file} --query q --output {tmp_path}/out"
    assert (
        cli.main([*command.split(), "--connector", "other", "--parallelism", "4"]) == 1
    )
    assert "--parallelism is for JDBC" in caplog.text
