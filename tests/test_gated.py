"""Tests for the data quality rules that gate loading a batch into the target."""

import json

import pytest

from ledgerlift import Rule, cli
from ledgerlift.errors import InvalidArgument
from ledgerlift.plans.gated import evaluate_rules
from tests.comparison import assert_same_rows


def test_tolerance_is_inclusive_and_null_is_not_a_violation(spark):
    rules = [
        Rule("at", "id < 2", 0.25),
        Rule("over", "id < 3", 0.25),
        Rule("null", "id < NULL"),
    ]
    expected = [
        ("at", 2, 8, 0.25, True),
        ("over", 3, 8, 0.25, False),
        ("null", 0, 8, 0.0, True),
    ]
    assert_same_rows(evaluate_rules(spark.range(8), rules), expected)
    with pytest.raises(InvalidArgument):
        evaluate_rules(spark.range(8), [])


def test_staged_batch_is_not_reused_after_failing_validation(
    spark, small_dir, empty_dir, tmp_path
):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(
        json.dumps([{"name": "no_amount", "broken_when": "amount IS NULL"}])
    )
    command = f"load --job-name nightly --work-dir {tmp_path} --stage --rules {rules_path} --source"
    assert cli.main([*command.split(), empty_dir]) == 1
    assert cli.main([*command.split(), small_dir]) == 0


def test_failed_quality_gate_prints_rule_results_and_exits_nonzero(
    spark, empty_dir, capsys
):
    assert cli.main(["quality_gated_load", empty_dir]) == 1
    assert "name_missing" in capsys.readouterr().out
