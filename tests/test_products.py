"""Test the four data products against manually calculated results."""

from datetime import date

import pytest

from effortbook.operators.labels import TooManyFlagsError, with_all_flags
from effortbook.operators.ledger import build_ledger
from effortbook.operators.notes import compact_notes
from effortbook.operators.projects import (
    build_project_headers,
    build_project_table,
    drop_label_lists,
)
from effortbook.operators.rejects import find_rejects
from effortbook.operators.reports import build_report
from effortbook.operators.snapshot import (
    build_project_model,
    explode_all_lists,
    nest_projects,
    summarize_snapshot,
)
from effortbook.operators.timesheets import build_timesheet
from effortbook.queries.plain_sql import render_plain_sql
from effortbook.queries.projects import project_table_all_flags
from effortbook.schemas import PROJECTS
from effortbook.sources.tables import read_tracker_data
from effortbook.workspace import materialize
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    make_issue,
    make_note,
    collect_rows,
    run_sql,
    table,
)


@pytest.fixture(scope="module")
def snapshot(example):
    return materialize(nest_projects(*example))


def test_ledger(example):
    ledger = build_ledger(*example)
    assert_same_rows(
        collect_rows(
            ledger,
            "iid",
            "note_id",
            "unit",
            "funding",
            "time",
            "time_spent",
            "timesaved",
            "is_closed",
        ),
        [
            (
                1,
                None,
                "SCI:CS",
                "Project",
                parse_timestamp("2021-01-10 08:00"),
                None,
                None,
                None,
            ),
            (
                1,
                101,
                "SCI:CS",
                "Project",
                parse_timestamp("2021-02-03 22:00"),
                28_800,
                None,
                False,
            ),
            (
                1,
                102,
                "SCI:CS",
                "Project",
                parse_timestamp("2021-02-03 22:00"),
                -7200,
                None,
                False,
            ),
            (
                1,
                103,
                "SCI:CS",
                "Project",
                parse_timestamp("2021-02-28 22:30"),
                14_400,
                None,
                False,
            ),
            (
                1,
                104,
                "SCI:CS",
                "Project",
                parse_timestamp("2022-01-04 09:00"),
                0,
                57_600,
                False,
            ),
            (
                1,
                105,
                "SCI:CS",
                "Project",
                parse_timestamp("2022-01-05 10:00"),
                0,
                None,
                True,
            ),
            (
                2,
                None,
                "ENG-SCI",
                "Unit-Grant",
                parse_timestamp("2021-12-31 22:30"),
                0,
                None,
                None,
            ),
            (
                2,
                201,
                "ENG-SCI",
                "Unit-Grant",
                parse_timestamp("2022-01-03 09:00"),
                0,
                None,
                False,
            ),
            (
                2,
                202,
                "ENG-SCI",
                "Unit-Grant",
                parse_timestamp("2022-01-04 09:00"),
                0,
                None,
                False,
            ),
            (
                2,
                203,
                "ENG-SCI",
                "Unit-Grant",
                parse_timestamp("2022-01-01 22:00"),
                7200,
                None,
                False,
            ),
            (
                3,
                None,
                "",
                "Unknown",
                parse_timestamp("2021-05-01 12:00"),
                None,
                None,
                None,
            ),
            (
                4,
                None,
                "ENG",
                "Grant",
                parse_timestamp("2021-02-01 08:00"),
                None,
                None,
                None,
            ),
            (
                4,
                401,
                "ENG",
                "Grant",
                parse_timestamp("2021-02-04 12:00"),
                10_800,
                None,
                False,
            ),
            (
                4,
                402,
                "ENG",
                "Grant",
                parse_timestamp("2021-02-10 12:00"),
                0,
                21_600,
                False,
            ),
        ],
    )


def test_report(example):
    report = build_report(build_ledger(*example))
    assert collect_rows(report.time_per_unit) == [
        ("ENG", 10_800),
        ("ENG-SCI", 7200),
        ("SCI:CS", 36_000),
    ]
    assert collect_rows(report.time_per_unit_month) == [
        ("ENG", date(2021, 2, 1), 0.375),
        ("ENG-SCI", date(2022, 1, 1), 0.25),
        ("SCI:CS", date(2021, 1, 1), 0),
        ("SCI:CS", date(2021, 2, 1), 0.75),
        ("SCI:CS", date(2021, 3, 1), 0.5),
        ("SCI:CS", date(2022, 1, 1), 0),
    ]
    assert collect_rows(
        report.person_unit_share, "author", "unit", "round(share_pct, 4)"
    ) == [
        ("Ann", "ENG", 27.2727),
        ("Ann", "ENG-SCI", 18.1818),
        ("Ann", "SCI:CS", 54.5455),
        ("Bob", "ENG-SCI", 0),
        ("Bob", "SCI:CS", 100),
    ]
    assert collect_rows(report.cumulative_spent_saved, "iid", "variable", "value") == [
        (4, "saved_h", 6),
        (4, "spent_h", 3),
        (1, "saved_h", 22),
        (1, "spent_h", 13),
    ]


def test_report_with_custom_time_zone(example):
    report = build_report(build_ledger(*example, zone="UTC"), year=2021, zone="UTC")
    assert collect_rows(report.time_per_unit_month) == [
        ("ENG", date(2021, 2, 1), 0.375),
        ("ENG-SCI", date(2021, 12, 1), 0),
        ("SCI:CS", date(2021, 1, 1), 0),
        ("SCI:CS", date(2021, 2, 1), 1.25),
    ]


def test_project_model(snapshot):
    model = build_project_model(snapshot, flags=True)
    projects = {row.iid: row for row in model.projects.collect()}
    columns = [
        "unit",
        "unit1",
        "year",
        "year1",
        "size_d",
        "duration_inferred_s",
        "timesaved",
        "timesaved_multiplier",
    ]
    assert {iid: [row[name] for name in columns] for iid, row in projects.items()} == {
        1: ["SCI:CS", "SCI", 2021, 2021, 2, 144_000, 230_400, 6.4],
        2: ["ENG+SCI", "ENG+SCI", 2022, 2022, 10, 288_000, None, None],
        3: [None, None, 2021, 2021, 0, 0, 7200, None],
        4: ["ENG", "ENG", 2021, 2021, 0.125, 10_800, 21_600, 2],
    }
    first = projects[1]
    assert (first.assignee, first.contact, first.summary) == (
        "ann,bob",
        "a@example.org,b@example.org",
        "Build it",
    )
    assert (first.task, first.publications, first.time_due) == (
        "SwDev,Workflow",
        2,
        parse_timestamp("2021-06-30 03:00"),
    )
    assert (first.swdev, first.customer_x, first.a_discuss, projects[2].a_discuss) == (
        True,
        True,
        None,
        True,
    )
    assert [
        child.count()
        for child in (model.tasks, model.labels, model.kpis, model.metadata)
    ] == [2, 2, 6, 3]
    assert_same_rows(
        collect_rows(
            model.timespent,
            "iid",
            "time_spentat",
            "spender",
            "yearmonth",
            "timespent_s",
        ),
        [
            (1, parse_timestamp("2021-02-04 00:00"), "Ann", "2021-02", 28_800),
            (1, parse_timestamp("2021-02-04 00:00"), "Ann", "2021-02", -7200),
            (1, parse_timestamp("2021-03-01 00:30"), "Bob", "2021-03", 14_400),
            (2, parse_timestamp("2022-01-02 00:00"), "Ann", "2022-01", 7200),
            (4, parse_timestamp("2021-02-04 14:00"), "Ann", "2021-02", 10_800),
        ],
    )


def test_kpi_overflow_does_not_affect_other_totals(spark):
    issues = table(
        spark,
        "issues",
        [make_issue(1, description=f"/projects {2**63 - 1}"), make_issue(2)],
    )
    notes = table(
        spark,
        "notes",
        [
            make_note(iid, iid, "2021-01-02", "/projects 1\n/software 2")
            for iid in (1, 2)
        ],
    )
    assert sorted(
        collect_rows(build_project_table(issues, notes), "iid", "projects", "software")
    ) == [(1, None, 2), (2, 1, 2)]


@pytest.mark.parametrize("left_out", ["metadata", "labels", "kpis", "tasks"])
def test_each_column_group_can_be_excluded(snapshot, left_out):
    groups = {
        "contact": "metadata",
        "a_discuss": "labels",
        "timesaved": "kpis",
        "swdev": "tasks",
        "task": "tasks",
    }
    columns = build_project_model(
        snapshot, without=[left_out], flags=True
    ).projects.columns
    assert {name for name in groups if name in columns} == {
        name for name in groups if groups[name] != left_out
    }


@pytest.mark.parametrize(
    ("name", "month", "days", "apply_resets", "booked"),
    [
        (
            "Ann",
            (2021, 2),
            28,
            False,
            {(4, "Project"): 6, (4, "Grant"): 3, (4, "Base"): -1.75},
        ),
        ("Bob", (2021, 2), 28, False, {(28, "Project"): 4, (28, "Base"): 3.25}),
        ("Bob", (2022, 1), 31, False, {(3, "Grant"): 3, (3, "Base"): 4.25}),
        ("Bob", (2022, 1), 31, True, {}),
        ("O'Nobody", (2024, 2), 29, False, {}),
    ],
)
def test_timesheet(example, name, month, days, apply_resets, booked):
    sources = {"Base", *(funding for _, funding in booked)}
    default_hours = {
        (day, funding): 7.25 if funding == "Base" else 0
        for day in range(1, days + 1)
        for funding in sources
    }
    timesheet = build_timesheet(
        *example, *month, name, apply_resets=apply_resets
    ).collect()
    assert {
        (row.day.day, row.funding): row.hours for row in timesheet
    } == default_hours | booked
    assert len(timesheet) == len(default_hours)


@pytest.mark.usefixtures("cluster_like")
def test_long_lists_are_paginated_without_data_loss(spark, hostile_data):
    records = materialize(
        nest_projects(*read_tracker_data(spark, hostile_data), page_size=7)
    )
    assert collect_rows(
        records,
        "max(size(time_list))",
        "max(size(kpi_list))",
        "max(size(metadata_list))",
    ) == [(7, 7, 7)]
    model = build_project_model(records)
    results = {
        "project_json_exchange": explode_all_lists(records),
        "project_snapshot": summarize_snapshot(records),
        "project_model": model.projects,
        "timespent_table": model.timespent,
        "kpi_table": model.kpis,
        "metadata_table": model.metadata,
        "tasks_table": model.tasks,
        "labels_table": model.labels,
    }
    for name, result in results.items():
        columns, expected = run_sql(hostile_data, render_plain_sql(name))
        assert_same_rows(collect_rows(result, *columns), expected)


def test_compacted_notes_produce_same_results(spark, hostile_data):
    issues, notes = read_tracker_data(spark, hostile_data)
    compacted_notes = materialize(compact_notes(notes))
    results = {
        "ledger_build": build_ledger(issues, compacted_notes),
        "project_model": drop_label_lists(build_project_table(issues, compacted_notes)),
        "find_rejects": find_rejects(issues, compacted_notes),
    }
    for name, result in results.items():
        assert_same_rows(
            collect_rows(result), run_sql(hostile_data, render_plain_sql(name))[1]
        )


def test_adds_flag_column_for_each_free_form_label_and_task(spark, hostile_data):
    flagged_projects = project_table_all_flags(spark, hostile_data)
    rows = flagged_projects.collect()
    issues_per_flag = [
        sorted([row.project_id, row.iid] for row in rows if row[name] is not None)
        for name in flagged_projects.columns[len(PROJECTS) :]
    ]
    issues_per_label_sql = f"""SELECT list_sort(list(DISTINCT [project_id, iid])) FROM ({render_plain_sql("classify_labels")})
        WHERE kind IN ('other', 'task') GROUP BY kind, value"""
    assert sorted(issues_per_flag) == sorted(
        issues for (issues,) in run_sql(hostile_data, issues_per_label_sql)[1]
    )
    assert_same_rows(
        [row[: len(PROJECTS)] for row in rows],
        run_sql(hostile_data, render_plain_sql("project_model"))[1],
    )


def test_raises_when_flags_exceed_max_columns(spark):
    issues = table(
        spark,
        "issues",
        [make_issue(1, labels=["a", "b", "c"]), make_issue(2, labels=["c", "b"])],
    )
    headers = build_project_headers(issues)
    assert with_all_flags(headers, headers, max_columns=3).columns == [
        *headers.columns,
        "a",
        "b",
        "c",
    ]
    with pytest.raises(TooManyFlagsError, match="labels_table"):
        with_all_flags(headers, headers, max_columns=2)
