"""Test the command-line interface."""

import pytest

from ledgerlift import cli, streaming
from ledgerlift.jobs import JOBS
from tests.comparison import assert_matches_sql


def test_malformed_batch_date_exits_with_error(tmp_path, caplog):
    command = f"load --job-name x --source {tmp_path} --work-dir {tmp_path} --batch-date today"
    assert cli.main(command.split()) == 1
    assert "YYYY-MM-DD" in caplog.text


def test_job_parameters_are_exposed_as_cli_options(spark, small_dir, tmp_path):
    command = (
        f"top_customers_per_category {small_dir} --count 2 --output {tmp_path}/top"
    )
    assert cli.main(command.split()) == 0
    assert {
        row.spend_rank for row in spark.read.parquet(f"{tmp_path}/top").collect()
    } == {1, 2}


def test_streaming_jobs_accept_files_per_batch_option(spark, small_dir, tmp_path):
    command = (
        f"stream_deduplicate {small_dir} --files-per-batch 1 --output {tmp_path}/out"
    )
    assert cli.main(command.split()) == 0
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert_matches_sql(output_df, streaming.stream_deduplicate, small_dir)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)
