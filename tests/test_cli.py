"""Tests for the command-line interface."""

import pytest

from tests.compare import assert_matches_sql
from tillbook import cli
from tillbook.plans.catalog import QUERIES


@pytest.fixture(autouse=True)
def in_the_tests_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda master: spark)


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(QUERIES) <= set(capsys.readouterr().out.split())


def test_output_option_writes_full_result(spark, tiny_tables, location):
    cli.main(["sales_summary", tiny_tables, "--output", location])
    assert_matches_sql(
        spark.read.parquet(location), QUERIES["sales_summary"], tiny_tables
    )


def test_builds_monthly_report_then_summarizes_from_store(
    tiny_tables, location, capsys
):
    cli.main(
        [
            "monthly_report",
            tiny_tables,
            "--month",
            "202503",
            "--mode",
            "corrected",
            "--location",
            location,
        ]
    )
    capsys.readouterr()
    cli.main(["sales_summary", location, "--from-store", "--months", "202503"])
    assert "202503" in capsys.readouterr().out


def test_invalid_month_exits_with_error_message(tiny_tables, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["monthly_report", tiny_tables, "--month", "2025-09"])
    assert exc_info.value.code == 1
    assert "yyyyMM" in capsys.readouterr().err
