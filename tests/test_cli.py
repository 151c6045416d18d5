"""Test that the CLI passes options to jobs and reports their outcome."""

from datetime import date

import pytest

from tenura import cli
from tenura.plans import JOBS
from tenura.sources.schemas import RAW_TABLES
from tests.support import collect_tuples


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_build_then_report_with_filters(spark, example, target, tmp_path, capsys):
    path_args = ["--source", example, "--target", target]
    assert cli.main(["build_warehouse", *path_args, "--as-of", "2024-05-31"]) == 0
    assert "fct_customer_monthly_activity" in capsys.readouterr().out
    filter_args = ["--countries", "UK", "FR", "--months", "2024-04-01", "2024-12-01"]
    assert (
        cli.main(
            [
                "monthly_counts",
                *path_args,
                *filter_args,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    output_rows = sorted(collect_tuples(spark.read.parquet(str(tmp_path / "out"))))
    assert output_rows == [
        (date(2024, 4, 1), 0, 0, 0, 2),
        (date(2024, 5, 1), 0, 0, 0, 0),
    ]


def test_exit_code_reflects_check_results(example, awkward):
    assert cli.main(["run_checks", "--source", example]) == 0
    assert cli.main(["run_checks", "--source", awkward]) == 1


def test_exit_code_reflects_latest_export_load_status(tmp_path):
    def write_and_load_export(export_date, tables):
        (tmp_path / export_date).mkdir()
        for table in tables:
            (tmp_path / export_date / f"{table}.csv").write_text("header only\n")
        return cli.main(["load_raw_tables", "--source", str(tmp_path)])

    assert write_and_load_export("2024-07-01", ["customers"]) == 1
    assert write_and_load_export("2024-07-08", RAW_TABLES) == 0
    with pytest.raises(FileNotFoundError):
        cli.main(["load_raw_tables", "--source", str(tmp_path / "mistyped")])


def test_rejects_malformed_date_before_running_job(example):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["dim_customer", "--source", example, "--as-of", "yesterday"])
