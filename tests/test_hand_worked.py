"""Tests for audits, management reports and product options, using small inputs with hand-computed results."""

from datetime import date

import pytest

from effortbook.functions.commands import Command, Kpis
from effortbook.operators.rejects import BadValuesError
from effortbook.queries.catalogue import QUERIES
from effortbook.sources.tables import read_published_table
from tests.example import ISSUES, NOTES
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    make_change_event,
    make_issue,
    make_note,
    collect_rows,
    write_rows,
    write_tables,
)

TRACKERS = [
    {"project_id": n, "name": name, "path_with_namespace": f"it/{name}"}
    for n, name in enumerate("xyz", 1)
]


def run_query(spark, base_dir, query_name, issues=ISSUES, notes=NOTES, **options):
    input_dir = write_tables(
        base_dir / "in", trackers=TRACKERS, issues=issues, notes=notes
    )
    return QUERIES[query_name](spark, input_dir, **options)


@pytest.mark.parametrize(
    ("name", "columns", "expected"),
    [
        ("reset_audit", "iid, voided_s, kept_s", [(2, 10_800, 7200)]),
        (
            "task_effort",
            "task, days_touched, days_shared",
            [("SwDev", 1.25, 0.625), ("Workflow", 1.25, 0.625)],
        ),
        (
            "customer_directory",
            "address, spent_s",
            [("a@example.org", 36_000), ("b@example.org", 36_000)],
        ),
        ("estimate_overruns", "iid, final_s", [(4, 10_800)]),
        (
            "overbooked_days",
            "author, day, base_hours",
            [("Ann", date(2021, 2, 4), -1.75)],
        ),
        ("stale_projects", "iid", [(2,), (3,), (4,)]),
    ],
)
def test_query_results_on_example_tracker(spark, tmp_path, name, columns, expected):
    issues = ISSUES[:1] if name == "task_effort" else ISSUES
    assert_same_rows(
        collect_rows(run_query(spark, tmp_path, name, issues), *columns.split(", ")),
        expected,
    )


def test_uncounted_entries_reports_only_malformed_time_entries(spark, tmp_path):
    bodies = ["Added 2h of time spent", "added 2h of time spent", "We talked"]
    notes = [make_note(n, 1, "2024-01-01", body) for n, body in enumerate(bodies)] * 2
    assert collect_rows(
        run_query(spark, tmp_path, "uncounted_entries", notes=notes), "note_id"
    ) == [(0,)]


def test_name_conflicts_reports_username_with_multiple_names(spark, tmp_path):
    notes = [
        make_note(n, 1, "2024-01-01", f"added {n}h of time spent", author)
        for n, author in enumerate(["Ann", "ANN", "Bo"], 1)
    ]
    actual = collect_rows(
        run_query(spark, tmp_path, "name_conflicts", notes=notes),
        "username",
        "author",
        "hours",
    )
    assert sorted(actual) == [("ann", "ANN", 2), ("ann", "Ann", 1)]


def test_estimate_revisions_reports_first_and_last_estimates(spark, tmp_path):
    notes = [
        make_note(n, 1, f"2021-02-0{9 - n}", f"changed time estimate to {n}d")
        for n in (1, 2, 3)
    ]
    [row] = collect_rows(
        run_query(spark, tmp_path, "estimate_revisions", notes=notes * 2)
    )
    assert row.index(86_400) < row.index(28_800) and 3 in row and 36_000 in row


def test_deduplicates_estimates_across_notes_and_optional_estimate_notes(
    spark, tmp_path
):
    first_note, second_note = (
        make_note(n, 1, f"2021-02-0{n}", f"changed time estimate to {n}h")
        for n in (1, 4)
    )
    write_rows(tmp_path / "issues.parquet", "issues", [make_issue(1, spent=7200)])
    write_rows(tmp_path / "notes.parquet", "notes", [second_note])
    assert collect_rows(
        QUERIES["estimate_revisions"](spark, str(tmp_path)), "estimates", "first_ratio"
    ) == [(1, 0.5)]
    write_rows(
        tmp_path / "estimate_notes.parquet", "estimate_notes", [first_note, second_note]
    )
    assert collect_rows(
        QUERIES["estimate_revisions"](spark, str(tmp_path)), "estimates", "first_ratio"
    ) == [(2, 2.0)]


def test_status_durations_combines_versions_current_issue_and_change_feed(
    spark, tmp_path
):
    def make_version(day, status):
        return make_issue(
            1,
            labels=["Unit::A", f"Status::{status}"],
            updated_at=parse_timestamp(f"2024-01-{day:02d}"),
            version_id=day,
        )

    input_dir = write_tables(
        tmp_path,
        issue_versions=[
            make_version(1, "Waiting"),
            make_version(3, "Doing"),
            make_version(4, "Doing"),
            make_version(8, "Overruled"),
        ]
        * 2,
        issues=[make_version(8, "Waiting")],
        issue_updates=[make_change_event(1, make_version(9, "Review"), "2024-01-09")],
    )
    durations_df = QUERIES["status_durations"](
        spark, input_dir, until=parse_timestamp("2024-01-19")
    )
    actual = collect_rows(
        durations_df, "status", "project_count", "current_projects", "mean_days"
    )
    assert sorted(actual) == [
        ("Doing", 1, 0, 5),
        ("Review", 1, 1, 10),
        ("Waiting", 1, 0, 3),
    ]


def test_customer_reach_is_zero_without_customers(spark, tmp_path):
    assert collect_rows(
        run_query(spark, tmp_path, "approx_customer_reach", [make_issue(1)], [])
    ) == [("all", None, None, 0)]


def test_reversed_oversized_time_entry_does_not_overflow(spark, tmp_path):
    bodies = [f"added {2**63 - 1}s", "added 1h", f"subtracted {2**63 - 1}s"]
    notes = [
        make_note(n, 1, f"2023-0{1 + n // 2}-10", f"{body} of time spent")
        for n, body in enumerate(bodies)
    ]
    report_df = run_query(spark, tmp_path, "annual_report", ISSUES[:1], notes)
    assert collect_rows(report_df.where("dataset = 'unit_seconds'"), "value") == [
        (3600,)
    ]
    assert collect_rows(
        run_query(spark, tmp_path, "project_snapshot", ISSUES[:1], notes),
        "time_items_s",
    ) == [(3600,)]


def test_report_filters_by_year_and_tracker(spark, tmp_path):
    issues = [
        *ISSUES,
        make_issue(1, "2022-05-01", project_id=2, labels=["Unit::Other"]),
    ]
    assert sorted(
        collect_rows(
            run_query(spark, tmp_path, "time_per_unit", issues, year=2022, tracker="x")
        )
    ) == [
        ("ENG-SCI", 7200),
        ("SCI:CS", 0),
    ]


@pytest.mark.parametrize(
    "name",
    ["project_model", "full_refresh", "timesheets_all_staff", "annual_tracker_close"],
)
def test_strict_mode_fails_before_writing(spark, tmp_path, name):
    with pytest.raises(BadValuesError):
        run_query(
            spark,
            tmp_path,
            name,
            [make_issue(1, labels=["Size::Huge"])],
            output=f"{tmp_path}/out",
            strict=True,
        )
    assert not (tmp_path / "out").exists()


def test_custom_kpis_are_parsed_case_insensitively_into_columns(spark, tmp_path):
    notes = [
        make_note(
            1,
            1,
            "2024-01-01",
            "/tiMesaVEd: 1W\n/Trained 2\n/trained 3\n/computesaved soon\n/CONTACT x",
        )
    ]
    result_df = run_query(
        spark,
        tmp_path,
        "custom_kpi_products",
        [make_issue(1)],
        notes,
        output=f"{tmp_path}/out",
    )
    actual = collect_rows(result_df, "product", "timesaved", "trained", "computesaved")
    assert sorted(actual) == [
        ("ledger", 144_000, 3, None),
        ("projects", 144_000, 5, None),
    ]
    assert collect_rows(
        read_published_table(spark, f"{tmp_path}/out/rejects"), "kind", "position"
    ) == [("kpi_duration", 4)]
    assert collect_rows(
        read_published_table(spark, f"{tmp_path}/out/model/projects"), "contact"
    ) == [(None,)]
    with pytest.raises(TypeError):
        Kpis.with_own([Command("grant", "str", "/grant")])
    with pytest.raises(ValueError):
        Kpis.with_own([Command("unit", "int", "/unit")])
