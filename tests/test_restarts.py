"""Test that jobs restarted after a failure produce the same results as uninterrupted runs."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from slopewise.plans.monthly_fits import study_fit_incremental
from slopewise.plans.point_descents import point_descent_resumable
from slopewise.plans.reports import record_reports_run, regression_reports_run
from slopewise.plans.study_fits_sql import LINE_ROWS
from slopewise.registry import all_jobs
from slopewise.storage.folders import Folder
from slopewise.streaming import ingest, monitoring, training
from tests import odd_rows
from tests.restated_jobs import SQL_BY_JOB
from tests.support import (
    build_line_rows,
    assert_same_table,
    run_sql,
    write_table,
    write_tables,
)


class InjectedFailure(Exception):
    """Raised to simulate a job failure."""


def run_with_injected_failures(monkeypatch, run):
    """Retry `run` until it succeeds, allowing one commit per attempt. Return its result and the failure count."""
    original_move_to, commits = Folder.move_to, []

    def fail_on_second_move(folder, target):
        commits.append(target)
        if len(commits) > 1:
            raise InjectedFailure("stopped for the test")
        original_move_to(folder, target)

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "move_to", fail_on_second_move)
        for failure_count in range(30):
            commits.clear()
            try:
                return run(), failure_count
            except Exception as error:
                if "stopped for the test" not in str(error):
                    raise
    raise AssertionError("the job makes no progress between stops")


@pytest.mark.parametrize(
    "job",
    [
        point_descent_resumable,
        study_fit_incremental,
        ingest.model_store_upsert,
        ingest.stream_purchase_upsert,
        monitoring.stream_action_counts,
        monitoring.stream_daily_correlation,
        monitoring.stream_model_errors,
        training.stream_study_fit,
        training.stream_point_descent,
    ],
)
def test_jobs_recover_from_failures_between_commits(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    options = {"files_per_save": 3} if job is training.stream_point_descent else {}
    result, failure_count = run_with_injected_failures(
        monkeypatch, lambda: job(spark, odd_dir, str(tmp_path), **options)
    )
    assert failure_count >= 3
    assert_same_table(
        result,
        run_sql(SQL_BY_JOB[job], odd_dir) if job in SQL_BY_JOB else job(spark, odd_dir),
    )


@pytest.mark.parametrize("job", [regression_reports_run, record_reports_run])
def test_restarted_report_runs_write_each_output_exactly_once(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    result, failure_count = run_with_injected_failures(
        monkeypatch, lambda: job(spark, odd_dir, str(tmp_path))
    )
    outputs = result.collect()
    assert failure_count == len(outputs) - 1
    for name, row_count in outputs:
        output_table = pq.read_table(tmp_path / name)
        assert output_table.num_rows == row_count
        assert_same_table(output_table, run_sql(SQL_BY_JOB[all_jobs()[name]], odd_dir))

    files = sorted(tmp_path.rglob("*"))
    assert sorted(job(spark, odd_dir, str(tmp_path)).collect()) == sorted(outputs)
    assert sorted(tmp_path.rglob("*")) == files


@pytest.mark.parametrize(
    "job, table",
    [
        (ingest.stream_multivar_ingest, "multivar_lines"),
        (ingest.model_store_upsert, "supplied_models"),
        (ingest.stream_purchase_upsert, "purchases"),
        (monitoring.stream_action_counts, "user_actions"),
        (monitoring.stream_daily_correlation, "observations"),
        (training.stream_study_fit, "observations"),
    ],
)
def test_streams_replay_uncommitted_batch_and_process_new_files(
    spark, tmp_path, job, table
):
    rows = odd_rows.TABLES[table]
    data_dir = tmp_path / "data"
    output = tmp_path / "output"
    write_table(data_dir / f"{table}.parquet" / "first.parquet", table, rows[2::3])
    write_table(data_dir / f"{table}.parquet" / "second.parquet", table, rows[1::3])
    job(spark, str(data_dir), str(output))

    # Delete the commit log entry so Spark treats the second batch as uncommitted even though its output was written.
    commits_dir = output / "progress" / "commits"
    for commit_file in [commits_dir / "1", *commits_dir.glob("*1.crc*")]:
        commit_file.unlink()
    write_table(data_dir / f"{table}.parquet" / "third.parquet", table, rows[::3])
    assert_same_table(
        job(spark, str(data_dir), str(output)), run_sql(SQL_BY_JOB[job], data_dir)
    )


POINT_FILES = {
    name: [f"{ord(name) + i},{i} 1 0 0 1 0 2 0.5" for i in range(4)]
    for name in "abcdef"
}


def add_point_files(data_dir, form, names):
    """Add point files to the input: a text directory, a Parquet directory, or a single rewritten Parquet file."""
    if form == "texts":
        (data_dir / "point_lines").mkdir(parents=True, exist_ok=True)
        for name in names:
            (data_dir / "point_lines" / name).write_text("\n".join(POINT_FILES[name]))
        return
    rows = build_line_rows({name: POINT_FILES[name] for name in names})
    path = data_dir / "point_lines.parquet"
    if form == "tables":
        for part in range(2):
            write_table(path / f"{names}-{part}.parquet", "point_lines", rows[part::2])
    else:
        existing_rows = (
            [tuple(row.values()) for row in pq.read_table(path).to_pylist()]
            if path.exists()
            else []
        )
        write_table(path, "point_lines", existing_rows + rows)


@pytest.mark.parametrize("form", ["texts", "tables", "one table"])
def test_online_descent_trains_on_new_files_exactly_once(spark, tmp_path, form, caplog):
    for names in ("abc", "def"):
        add_point_files(tmp_path / "data", form, names)
        incremental_df = training.stream_point_descent(
            spark, f"{tmp_path}/data", f"{tmp_path}/output"
        )
    full_data_dir = write_tables(
        tmp_path / "all", point_lines=build_line_rows(POINT_FILES)
    )
    assert_same_table(
        incremental_df, training.stream_point_descent(spark, full_data_dir)
    )
    assert not caplog.records
    assert not any(
        "line" in pq.read_schema(file).names
        for file in (tmp_path / "output").rglob("*.parquet")
    )


def test_online_descent_logs_out_of_order_and_modified_files(spark, tmp_path, caplog):
    for names in ("bd", "cd"):
        add_point_files(tmp_path, "tables", names)
        steps_df = training.stream_point_descent(
            spark, str(tmp_path), f"{tmp_path}/output"
        )
    assert [row[:3] for row in steps_df.orderBy("step_no").collect()] == [
        ("b", 1, 4),
        ("d", 2, 4),
        ("c", 3, 4),
    ]
    assert (
        "'c', arrived out of name order" in caplog.text
        and "'d', changed after" in caplog.text
    )


def test_modified_single_file_source_is_rejected(spark, tmp_path):
    rows = odd_rows.TABLES["user_actions"]
    monitoring.stream_action_counts(
        spark, write_tables(tmp_path, user_actions=rows[:3]), f"{tmp_path}/output"
    )
    with pytest.raises(ValueError, match="user_actions.parquet has changed"):
        monitoring.stream_action_counts(
            spark, write_tables(tmp_path, user_actions=rows), f"{tmp_path}/output"
        )


def test_late_rows_go_to_a_side_output(spark, odd_dir, tmp_path):
    monitoring.stream_daily_correlation(spark, odd_dir, str(tmp_path))
    late_sql = (
        f"SELECT * FROM {LINE_ROWS} WHERE received_at > observed_at + INTERVAL 24 HOURS"
    )
    assert_same_table(
        pq.read_table(tmp_path / "late_rows").drop_columns("observed_day"),
        run_sql(late_sql, odd_dir),
    )


def test_incremental_load_does_not_require_rows_from_closed_months(
    spark, odd_dir, tmp_path
):
    state_dir = str(tmp_path / "state")
    study_fit_incremental(spark, odd_dir, state_dir, open_month=date(2025, 3, 17))
    rows_since_march = [
        row for row in odd_rows.TABLES["observations"] if row[3].month >= 3
    ]
    result = study_fit_incremental(
        spark,
        write_tables(tmp_path / "later", observations=rows_since_march),
        state_dir,
    )
    assert_same_table(result, run_sql(SQL_BY_JOB[study_fit_incremental], odd_dir))


def test_incremental_load_completes_partially_loaded_month(spark, odd_dir, tmp_path):
    def load_range(name, start, end):
        rows = [row for row in odd_rows.TABLES["observations"] if start <= row[3] < end]
        return study_fit_incremental(
            spark, write_tables(tmp_path / name, observations=rows), f"{tmp_path}/state"
        )

    load_range("until late March", datetime.min, datetime(2025, 3, 25))
    with pytest.raises(ValueError, match="2025-03 had"):
        load_range(
            "March without its start", datetime(2025, 3, 2), datetime(2025, 4, 1)
        )
    load_range("until April", datetime.min, datetime(2025, 4, 1))
    result = load_range("only from April", datetime(2025, 4, 1), datetime.max)
    assert_same_table(result, run_sql(SQL_BY_JOB[study_fit_incremental], odd_dir))
