"""Tests for running jobs from the command line."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from tillmark import cli
from tillmark.operators.calendars import Holdout


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.parse_arguments(["--help"])
    help_words = capsys.readouterr().out.split()
    assert {
        "full_refresh",
        "loyal_customers",
        "stream_order_status",
    } <= cli.discover_jobs().keys()
    assert all(name in help_words for name in cli.discover_jobs())


def test_option_types_are_inferred_from_defaults():
    command = "category_recent_demand data --since 2024-05-01 --holdout 2025-07:2 --conf a=b=c"
    arguments = cli.parse_arguments(command.split())
    assert arguments.since == date(2024, 5, 1)
    assert arguments.holdout == Holdout(date(2025, 7, 1), 2)
    assert arguments.conf == [("a", "b=c")]


def test_run_prints_result(spark, odd_dir, capsys):
    cli.run(spark, cli.parse_arguments(["weekday_sales", odd_dir]))
    assert "Segunda-feira" in capsys.readouterr().out


def test_save_writes_full_result_and_does_not_overwrite(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "result")
    arguments = cli.parse_arguments(
        ["loyal_customers", odd_dir, "--k", "3", "--save", output_path]
    )
    cli.run(spark, arguments)
    assert spark.read.parquet(output_path).count() == 3
    with pytest.raises(AnalysisException, match="already exists"):
        cli.run(spark, arguments)
