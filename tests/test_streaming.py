"""Test streaming jobs on file sources, including interruptions, restarts and late-arriving data."""

import json
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from effortbook.plans.ingest import ingest_notes
from effortbook.queries.live import stream_issue_time_totals, stream_time_entries
from effortbook.queries.plain_sql import render_plain_sql
from effortbook.schemas import INPUT_TABLES
from effortbook.sources.arrivals import read_file_stream, replay_table
from effortbook.sources.batch_table import BatchTable
from effortbook.sources.tables import read_table, read_tracker_data
from effortbook.streaming.bookings import (
    DailyFundingHours,
    IssueTimeTotals,
    TimeEntries,
    UnitMonthEffort,
)
from effortbook.streaming.corrections import KpiCorrections, StatusBoard
from effortbook.streaming.wrapups import MissingWrapups
from tests.support import (
    assert_same_rows,
    ingest_batch,
    make_issue,
    make_note,
    read_rows,
    collect_rows,
    run_sql,
    table,
    write_rows,
)

# Query name -> (job class, source table, setup mode). "load" bootstraps from stored rows; "join" joins with issues.
JOBS = {
    "stream_time_entries": (TimeEntries, "notes", None),
    "stream_issue_time_totals": (IssueTimeTotals, "notes", None),
    "stream_unit_month_effort": (UnitMonthEffort, "notes", "join"),
    "stream_daily_funding_hours": (DailyFundingHours, "notes", "join"),
    "stream_missing_wrapups": (MissingWrapups, "notes", None),
    "stream_kpi_corrections": (KpiCorrections, "note_updates", "load"),
    "stream_status_board": (StatusBoard, "issue_updates", "load"),
}


@pytest.mark.parametrize("name", JOBS)
def test_job_recovers_from_failure_between_table_commits(
    spark, hostile_data, tmp_path, monkeypatch, name
):
    job_class, source_table, setup_mode = JOBS[name]
    issues, notes = read_tracker_data(spark, hostile_data)
    rows = read_rows(hostile_data, source_table)
    original_commit = BatchTable.commit

    def create_job():
        job = (
            job_class(spark, str(tmp_path), issues)
            if setup_mode == "join"
            else job_class(spark, str(tmp_path))
        )
        if setup_mode == "load":
            job.load(issues if source_table == "issue_updates" else notes)
        return job

    def commit_then_fail(*args):
        original_commit(*args)
        raise InterruptedError("stopped")

    ingest_batch(create_job(), rows[0::3], source_table)
    job = create_job()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(BatchTable, "commit", commit_then_fail)
        ingest_batch(job, rows[1::3], source_table)
    result = ingest_batch(create_job(), rows[2::3] + rows[:50], source_table)
    assert_same_rows(
        collect_rows(result), run_sql(hostile_data, render_plain_sql(name))[1]
    )


def test_late_reset_retracts_only_earlier_entries(spark, tmp_path):
    job = UnitMonthEffort(
        spark,
        str(tmp_path),
        table(spark, "issues", [make_issue(1, labels=["Unit::A"])]),
    )
    january = ("A", date(2024, 1, 1), 1, 1.0)
    march = ("A", date(2024, 3, 1), 1, 1.0)
    one_day = "added 1d of time spent"
    monthly_effort = ingest_batch(
        job,
        [
            make_note(1, 1, "2024-01-10", one_day),
            make_note(3, 1, "2024-03-10", one_day),
        ],
    )
    assert sorted(collect_rows(monthly_effort)) == [january, march]
    assert collect_rows(
        ingest_batch(job, [make_note(2, 1, "2024-02-10", "removed time spent")])
    ) == [march]
    assert collect_rows(
        ingest_batch(job, [make_note(9, 1, "2020-01-10", one_day)])
    ) == [march]


def test_late_arriving_report_dated_within_deadline_retracts_reminder(spark, tmp_path):
    job = MissingWrapups(spark, str(tmp_path))
    assert (
        collect_rows(
            ingest_batch(
                job,
                [
                    make_note(1, 1, "2024-01-01", "closed"),
                    make_note(2, 9, "2024-01-31", "Hello"),
                ],
            )
        )
        == []
    )
    assert collect_rows(
        ingest_batch(job, [make_note(3, 1, "2024-01-31 00:00:01", "/timesaved 1d")]),
        "note_id",
    ) == [(1,)]
    assert (
        collect_rows(
            ingest_batch(job, [make_note(4, 1, "2024-01-31", "/timesaved 1d")])
        )
        == []
    )


@pytest.mark.parametrize("files", [1, 6])
def test_replay_runs_multiple_batches_and_quarantines_invalid_duration_once(
    spark, tmp_path, files
):
    job = TimeEntries(spark, str(tmp_path))
    notes = [
        make_note(
            n % 5, 1, "2024-01-01", f"added 1{'h' if n % 5 else 'hr'} of time spent"
        )
        for n in range(45)
    ]
    table(spark, "notes", notes).repartition(files).write.parquet(
        f"{tmp_path}/notes.parquet"
    )
    assert job.catch_up(replay_table(spark, str(tmp_path), "notes", 3)).count() == 4
    assert collect_rows(job.quarantine.read(), "note_id", "bad_text") == [
        (0, "added 1hr of time spent")
    ]
    assert job.entries.next_batch() == 4


def test_deduplicates_heavily_repeated_note_without_state_store(spark, tmp_path):
    entries = [
        make_note(n, 1, "2024-01-01", "added 1h of time spent") for n in range(10)
    ]
    write_rows(
        tmp_path / "landing" / "page.parquet", "notes", entries + entries[:1] * 30_000
    )
    job = TimeEntries(spark, str(tmp_path))
    query = job.start(
        read_file_stream(spark, f"{tmp_path}/landing", INPUT_TABLES["notes"]),
        availableNow=True,
    )
    query.awaitTermination()
    assert job.result().count() == 10
    assert not query.recentProgress[0].stateOperators


def test_query_with_output_path_processes_only_new_files(spark, tmp_path):
    def write_and_run(file_stem, rows):
        write_rows(f"{tmp_path}/notes.parquet/{file_stem}.parquet", "notes", rows)
        return collect_rows(
            stream_issue_time_totals(spark, str(tmp_path), f"{tmp_path}/out"),
            "entries",
            "spent_s",
        )

    one_hour = "added 1h of time spent"
    assert write_and_run("first", [make_note(1, 1, "2024-01-01", one_hour)]) == [
        (1, 3600)
    ]
    write_rows(
        f"{tmp_path}/notes.parquet/first.parquet",
        "notes",
        [make_note(9, 1, "2024-12-01", "removed time spent")],
    )
    assert write_and_run(
        "second",
        [
            make_note(1, 1, "2024-01-01", one_hour),
            make_note(2, 1, "2024-01-02", one_hour),
        ],
    ) == [(2, 7200)]


def test_query_with_output_path_runs_multiple_batches(spark, tmp_path):
    for n in range(6):
        write_rows(
            f"{tmp_path}/notes.parquet/{n}",
            "notes",
            [make_note(n, 1, "2024-01-01", "added 1h of time spent")],
        )
    assert (
        stream_time_entries(spark, str(tmp_path), f"{tmp_path}/out", batches=3).count()
        == 6
    )
    assert TimeEntries(spark, f"{tmp_path}/out").entries.next_batch() == 4


def test_streams_from_table_published_by_ingest_job(spark, tmp_path):
    entry = {
        "project_id": 1,
        "iid": 1,
        "created_at": "2024-01-01T00:00:00Z",
        "body": "added 1h of time spent",
    }
    lines = [
        {
            "line_id": n,
            "file_name": "page",
            "payload": json.dumps(entry | {"note_id": n}),
        }
        for n in range(3)
    ]
    for line_count in (1, 3):
        ingest_notes(table(spark, "note_export", lines[:line_count]), str(tmp_path))
        assert (
            stream_time_entries(spark, str(tmp_path), f"{tmp_path}/out").count()
            == line_count
        )


def test_streams_from_single_file_table(spark, hostile_data, tmp_path):
    result = stream_time_entries(spark, hostile_data, str(tmp_path))
    assert_same_rows(
        collect_rows(result),
        run_sql(hostile_data, render_plain_sql("stream_time_entries"))[1],
    )


def test_job_supports_processing_time_trigger(spark, hostile_data, tmp_path):
    job = StatusBoard(spark, str(tmp_path))
    job.load(read_table(spark, hostile_data, "issues"))
    landing_dir = tmp_path / "landing"
    write_rows(
        landing_dir / "page.parquet",
        "issue_updates",
        read_rows(hostile_data, "issue_updates"),
    )
    query = job.start(
        read_file_stream(spark, str(landing_dir), INPUT_TABLES["issue_updates"]),
        processingTime="1 second",
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        collect_rows(job.result()),
        run_sql(hostile_data, render_plain_sql("stream_status_board"))[1],
    )
