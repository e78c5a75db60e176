"""Test the command-line interface."""

from datetime import date

import pytest

from tallywatch import cli, read_published
from tests.support.building import day, build_series_rows, write_tables


def test_options_are_derived_from_job_parameters():
    argv = "gate_sensitivity tables --today 2024-02-03 --windows 7 14".split()
    options = cli.build_parser().parse_args(argv)
    assert (options.data_dir, options.today) == ("tables", date(2024, 2, 3))
    assert (options.windows, options.widths) == ([7, 14], (2, 3, 4))


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.discover_jobs()) <= set(capsys.readouterr().out.split())


def test_job_publishes_result(spark, tmp_path, configure):
    configure("spark.sql.session.timeZone", "UTC")
    counters = build_series_rows([10, 11, 12] * 10 + [90] + [10, 11, 12])
    data_dir = write_tables(tmp_path / "data", daily_activities=counters)
    result_dir = str(tmp_path)
    cli.main(
        [
            "detect",
            data_dir,
            "isolation_tree",
            "--activity-id",
            "1",
            "--result",
            result_dir,
        ]
    )
    assert [
        row.activity_date for row in read_published(spark, result_dir).collect()
    ] == [day(30)]
