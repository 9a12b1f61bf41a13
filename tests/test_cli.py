"""Tests for the command-line interface."""

import pytest

from airshed.cli import main
from airshed.jobs import JOBS
from airshed.sources.versions import read_published


def test_default_job_computes_and_publishes_zone_risk(spark, odd_dir, tmp_path, capsys):
    assert main(["--data", odd_dir, "--out", str(tmp_path)]) == 0
    assert "Wear N95 masks" in capsys.readouterr().out
    assert "risk_score" in read_published(spark, f"{tmp_path}/zone_risk").columns


def test_output_dir_is_passed_to_jobs_that_write_output(spark, odd_dir, tmp_path):
    assert main(["humidity_report", "--data", odd_dir, "--out", str(tmp_path)]) == 0
    assert [path.name for path in tmp_path.iterdir()] == ["humidity_chart"]


def test_list_option_describes_every_job(capsys):
    assert main(["--list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize(
    "arguments", [["no_such_job", "--data", "anywhere"], ["zone_risk"]]
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
