"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from slopewise import cli
from slopewise.registry import all_jobs


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda: spark)


def test_list_prints_all_jobs_with_descriptions(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_prints_schema_and_rows(odd_dir, capsys):
    cli.main(["run", "column_summary", odd_dir, "--rows", "1"])
    stdout = capsys.readouterr().out
    assert "|-- sd: double" in stdout and "|x1 " in stdout and "|x2 " not in stdout


def test_run_writes_to_given_output_paths(odd_dir, tmp_path):
    cli.main(
        [
            "run",
            "student_tsv_load",
            odd_dir,
            f"--output-dir={tmp_path}/load",
            f"--save-to={tmp_path}/result",
        ]
    )
    assert (
        pq.read_table(tmp_path / "result").num_rows
        == pq.read_table(tmp_path / "load/status=good").num_rows
        > 0
    )


def test_run_passes_parameters_to_job(odd_dir, tmp_path):
    overrides = ["--set=feature_count=1", "--set=step_size=0.01", "--set=max_steps=1"]
    cli.main(
        [
            "run",
            "point_descent_with_intercept",
            odd_dir,
            *overrides,
            f"--save-to={tmp_path}/one",
        ]
    )
    result = pq.read_table(tmp_path / "one")
    assert (result.column_names[1:3], result["steps_run"].to_pylist()) == (
        ["w1", "intercept"],
        [1],
    )
    cli.main(
        [
            "run",
            "point_training_run",
            odd_dir,
            "--set=runs=[[1e-9,1,false]]",
            f"--save-to={tmp_path}/runs",
        ]
    )
    assert set(pq.read_table(tmp_path / "runs")["intercept"].to_pylist()) == {0}


def test_run_logs_when_job_has_no_valid_input(odd_dir, caplog):
    cli.main(["run", "point_descent_with_intercept", odd_dir, "--set=feature_count=5"])
    assert "found nothing to work on" in caplog.text


@pytest.mark.parametrize(
    "arguments",
    [
        ["describe", "nothing"],
        ["run", "column_summary", "data", "--output-dir=out"],
        ["run", "column_summary", "data", "--set=seed=1"],
        ["run", "series_zip", "data", "--set=cutoff=soon"],
    ],
)
def test_invalid_arguments_exit_with_error_message(arguments, capsys):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert arguments[1] in capsys.readouterr().err
