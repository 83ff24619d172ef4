"""Overflow tests: a mistyped, oversized amount must not fail a job, and totals must recover once it is reversed."""

import pytest

from effortbook.queries.catalogue import QUERIES
from effortbook.sources.batch_table import INITIAL_LOAD
from effortbook.streaming.bookings import (
    DailyFundingHours,
    IssueTimeTotals,
    UnitMonthEffort,
)
from effortbook.streaming.corrections import KpiCorrections, StatusBoard
from tests.support import (
    ingest_batch,
    make_change_event,
    make_issue,
    make_note,
    collect_rows,
    table,
    write_tables,
)

MAX_LONG = 2**63 - 1
LABELS = ["Unit::A", "Funding::Grant"]

# The sum of the first two entries overflows BIGINT; all three net to one hour.
BOOKINGS = [
    make_note(n, 1, f"2023-01-10 10:0{n}", f"{body} of time spent")
    for n, body in enumerate(
        [f"added {MAX_LONG}s", "added 1h", f"subtracted {MAX_LONG}s"]
    )
]


def run_query(spark, input_dir, query_name, issues, notes=()):
    return QUERIES[query_name](
        spark, write_tables(input_dir, issues=issues, notes=notes)
    )


@pytest.mark.parametrize(
    ("kind", "column", "meanwhile", "settled"),
    [
        (IssueTimeTotals, "spent_s", None, 3600),
        (UnitMonthEffort, "days", pytest.approx(MAX_LONG / 28_800), 0.125),
        (DailyFundingHours, "hours", pytest.approx(MAX_LONG / 3600), 1),
    ],
)
def test_streaming_total_recovers_when_later_batch_reverses_amount(
    spark, tmp_path, kind, column, meanwhile, settled
):
    job_args = (
        []
        if kind is IssueTimeTotals
        else [table(spark, "issues", [make_issue(1, labels=LABELS)])]
    )
    job = kind(spark, str(tmp_path), *job_args)
    assert collect_rows(ingest_batch(job, BOOKINGS[:2]), column) == [(meanwhile,)]
    assert collect_rows(ingest_batch(job, BOOKINGS[2:]), column) == [(settled,)]


def test_streaming_kpi_total_recovers_after_note_edit(spark, tmp_path):
    job = KpiCorrections(spark, str(tmp_path))
    job.load(table(spark, "notes", [make_note(1, 1, "2023-01-10", "/projects 2")]))
    for day, amount, expected in ((1, MAX_LONG, None), (2, 1, 3)):
        change_event = make_change_event(
            day, make_note(2, 1, "2023-01-10", f"/projects {amount}"), f"2025-01-0{day}"
        )
        assert collect_rows(
            ingest_batch(job, [change_event], "note_updates"), "total"
        ) == [(expected,)]


def test_status_board_recovers_after_estimate_correction(spark, tmp_path):
    job = StatusBoard(spark, str(tmp_path))
    job.load(
        table(
            spark,
            "issues",
            [make_issue(1, estimate=MAX_LONG), make_issue(2, estimate=60)],
        )
    )
    assert collect_rows(job.result(), "estimate_s") == [(None,)]
    corrected_df = ingest_batch(
        job,
        [make_change_event(1, make_issue(1, estimate=40), "2025-01-01")],
        "issue_updates",
    )
    assert collect_rows(corrected_df, "estimate_s", "typeof(estimate_s)") == [
        (100, "bigint")
    ]


def test_job_resumes_from_totals_stored_as_bigint(spark, tmp_path):
    job = UnitMonthEffort(
        spark, str(tmp_path), table(spark, "issues", [make_issue(1, labels=LABELS)])
    )
    stored_totals_df = spark.sql(
        "SELECT 'A' AS unit, DATE'2023-01-01' AS month, 1L AS entries, 25200L AS seconds"
    )
    job.totals.commit(stored_totals_df, INITIAL_LOAD)
    assert collect_rows(ingest_batch(job, BOOKINGS[1:2]), "entries", "days") == [(2, 1)]


def test_running_sums_tolerate_intermediate_overflow(spark, tmp_path):
    issues = [make_issue(1, estimate=60, labels=LABELS)]
    overruns_df = run_query(spark, tmp_path, "estimate_overruns", issues, BOOKINGS)
    assert collect_rows(overruns_df, "note_id", "running_s", "final_s") == [
        (0, MAX_LONG, 3600)
    ]


def test_reconciliations_handle_overflow(spark, tmp_path):
    reset_note = make_note(9, 1, "2023-01-11", "removed time spent")
    timesheets_df = run_query(
        spark,
        tmp_path / "sheets",
        "timesheet_reconciliation",
        [make_issue(1)],
        [*BOOKINGS, reset_note],
    )
    assert collect_rows(
        timesheets_df, "timesheet_s", "model_s", "voided_s", "shifted_s"
    ) == [(3600, 0, 3600, 0)]
    totals_df = run_query(
        spark,
        tmp_path / "totals",
        "time_total_reconciliation",
        [make_issue(1, spent=60)],
        BOOKINGS[2:],
    )
    assert collect_rows(totals_df, "finding", "entries_s", "difference_s") == [
        ("differs", -MAX_LONG, None)
    ]


def test_computes_ratios_and_days_when_totals_exceed_bigint(spark, tmp_path):
    issue_fields = {"state": "closed", "estimate": MAX_LONG, "spent": MAX_LONG}
    issues = [
        make_issue(iid, labels=["Unit::A", f"Funding::{iid}"], **issue_fields)
        for iid in (1, 2, 3)
    ]
    dates_by_iid = {1: "2022-01-10", 2: "2022-02-10", 3: "2023-01-10"}
    notes = [
        make_note(iid, iid, day, f"added {MAX_LONG}s of time spent")
        for iid, day in dates_by_iid.items()
    ]
    notes += [
        make_note(10 + iid, iid, day, f"/timesaved {2**62}s")
        for iid, day in dates_by_iid.items()
    ]
    input_dir = write_tables(tmp_path, issues=issues, notes=notes)

    def collect_column(query_name, column, condition="true"):
        return [
            value
            for (value,) in collect_rows(
                QUERIES[query_name](spark, input_dir).where(condition), column
            )
        ]

    assert collect_column("estimate_accuracy", "total_ratio") == [1]
    assert collect_column("annual_impact", "multiplier", "level = 'all'") == [0.5]
    assert collect_column("funding_mix", "share_pct", "year = 2022") == [50, 50]
    assert collect_column(
        "rolling_unit_effort", "days_12m", "month = '2022-02-01'"
    ) == [pytest.approx(2 * MAX_LONG / 28_800)]
    assert (
        len(collect_column("unit_demand_forecast", "forecast_d", "forecast_d >= 0"))
        == 12
    )
