"""Tests for the command-line interface."""

from datetime import date

import pytest

from tests.support import assert_same_rows, run_sql
from tillwright import cli
from tillwright.jobs import JOBS
from tillwright.plans import get_reference_sql


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_job_accepts_data_dir_and_year_and_saves_result(spark, data_dirs, tmp_path):
    assert (
        cli.main(
            [
                "revenue_by_region",
                data_dirs["sf0.001"],
                "--year",
                "1996",
                "--save",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    sql = get_reference_sql(JOBS["revenue_by_region"]).replace("1997", "1996")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"), run_sql(data_dirs["sf0.001"], sql)
    )


def test_missing_table_exits_with_clear_error_message(tmp_path, capsys):
    assert cli.main(["revenue_by_region", str(tmp_path)]) == 1
    assert "revenue_by_region: table 'lineitem' is missing" in capsys.readouterr().err


def test_parses_options_using_job_parameter_types():
    parse_args = cli.build_parser().parse_args
    assert parse_args(
        ["publish_activity_by_day", "data", "--only-date", "2024-02-29"]
    ).only_date == date(2024, 2, 29)
    assert (
        parse_args(["nearest_products_approx", "data", "--reuse-index"]).reuse_index
        is True
    )
    assert parse_args(["hot_keys_approx", "data"]).share == 0.01
