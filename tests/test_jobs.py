"""Tests for the operational guarantees of batch jobs: reruns, input validation, restarts and strict mode."""

import csv
import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from effortbook import cli
from effortbook.operators import trackers
from effortbook.operators.ledger import build_ledger
from effortbook.operators.rejects import BadValuesError
from effortbook.operators.trackers import TrackerLookupError
from effortbook.plans import products, refresh
from effortbook.plans.gate import publish_clean_trackers, published_project_store
from effortbook.plans.ingest import report_from_ledger
from effortbook.queries.catalogue import QUERIES
from effortbook.queries.ledger import tracker_ledger
from effortbook.queries.projects import project_model
from effortbook.sources.ledger_csv import read_ledger, write_ledger
from effortbook.sources.releases import superseded_releases
from effortbook.sources.snapshots import read_snapshot
from effortbook.sources.tables import (
    SchemaError,
    publish_table,
    publish_tables,
    read_published_table,
)
from tests.example import ISSUES, NOTES
from tests.support import (
    assert_same_rows,
    make_issue,
    make_note,
    collect_rows,
    table,
    write_rows,
    write_tables,
)

TRACKERS = [
    {"project_id": 1, "name": "Desk", "path_with_namespace": "north/Desk"},
    {"project_id": 2, "name": "desk", "path_with_namespace": "south/desk"},
]


def list_releases(output_dir):
    return {
        path.relative_to(output_dir) for path in Path(output_dir).rglob("release-*")
    }


def test_csv_ledger_round_trips_arbitrary_text(spark, tmp_path):
    titles = [
        "",
        " a ",
        '"',
        '""',
        "a,b",
        "\\",
        '\\"',
        "\n",
        "\r",
        "a\r\nb",
        "#x",
        "null",
        "🙂",
        "a\0b",
        "x" * 70_000,
    ]
    issues_df = table(
        spark,
        "issues",
        [
            make_issue(n, "2023-03-12 02:30:00.000001", title=t)
            for n, t in enumerate(titles)
        ],
    )
    notes_df = table(
        spark,
        "notes",
        [
            make_note(n, n, "2023-01-01", "closed", name)
            for n, name in enumerate([None, *titles])
        ],
    )
    ledger_df = build_ledger(issues_df, notes_df)
    write_ledger(ledger_df, str(tmp_path))
    assert_same_rows(
        collect_rows(read_ledger(spark, str(tmp_path))), collect_rows(ledger_df)
    )

    issue_rows = []
    for path in tmp_path.glob("*/*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            issue_rows += [row for row in csv.DictReader(file) if not row["note_id"]]
    assert sorted(row["project"] for row in issue_rows) == sorted(titles)
    assert issue_rows[0]["time"] == "2023-03-12 02:30:00.000001+00:00"


def test_rerun_replaces_ledger_and_report_requires_only_csv(spark, example, tmp_path):
    issues_df, notes_df = example
    products.publish_ledger(issues_df, notes_df, str(tmp_path))
    assert (
        products.publish_ledger(
            issues_df.where("iid = 4"), notes_df, str(tmp_path)
        ).count()
        == 3
    )
    report = report_from_ledger(spark, str(tmp_path), str(tmp_path / "elsewhere"))
    assert collect_rows(report.time_per_unit) == [("ENG", 10_800)]
    assert len(superseded_releases(spark, f"{tmp_path}/*")) == 2


def test_failed_publish_preserves_previous_output(spark, tmp_path):
    publish_table(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        publish_table(
            spark.range(9).where("id < 5 OR raise_error('stopped')"), str(tmp_path)
        )
    assert read_published_table(spark, str(tmp_path)).count() == 2
    publish_table(spark.range(3), str(tmp_path))
    assert read_published_table(spark, str(tmp_path)).count() == 3


def test_multi_table_publish_is_atomic(spark, tmp_path):
    publish_tables(
        spark, {"parent": spark.range(1), "child": spark.range(1)}, str(tmp_path)
    )
    with pytest.raises(Exception, match="stopped"):
        failing_df = spark.range(9).where("id < 5 OR raise_error('stopped')")
        publish_tables(
            spark, {"parent": failing_df, "child": spark.range(9)}, str(tmp_path)
        )
    assert [
        read_published_table(spark, f"{tmp_path}/{name}").count()
        for name in ("parent", "child")
    ] == [1, 1]


def test_snapshot_and_json_export(spark, example, tmp_path):
    issues_df, notes_df = example
    products.publish_snapshot(issues_df.where("iid = 2"), notes_df, str(tmp_path))
    products.publish_snapshot(
        issues_df.where("iid > 2"), notes_df, str(tmp_path), strict=True
    )
    snapshot_df = read_snapshot(spark, f"{tmp_path}/snapshot")
    assert_same_rows(
        collect_rows(products.publish_projects_json(snapshot_df, str(tmp_path))),
        collect_rows(snapshot_df),
    )
    lines = [
        line
        for path in tmp_path.glob("projects_json/*/*.json")
        for line in path.read_text().splitlines()
    ]
    entries_by_iid = {
        record["iid"]: record["time_list"] for record in map(json.loads, lines)
    }
    assert entries_by_iid.keys() == {3, 4} and entries_by_iid[3] == []
    assert (
        entries_by_iid[4][0]["time_spentat"],
        entries_by_iid[4][0]["timespent_s"],
    ) == ("2021-02-04T14:00:00.000000", 10_800)


def test_report_is_sorted_and_overwrites_only_target_year(spark, example, tmp_path):
    ledger_df = build_ledger(*example)
    products.publish_report(ledger_df, str(tmp_path), 2021)
    products.publish_report(ledger_df, str(tmp_path), 2022)
    products.publish_report(ledger_df.where("iid = 2"), str(tmp_path), 2022)
    part_files = sorted(tmp_path.glob("report/2021/*/time_per_unit/*.parquet"))
    assert [
        unit for path in part_files for unit in pq.read_table(path)["unit"].to_pylist()
    ] == ["ENG", "SCI:CS"]
    assert collect_rows(
        read_published_table(spark, f"{tmp_path}/report/2022/time_per_unit")
    ) == [("ENG-SCI", 7200)]


def test_timesheets_overwrite_only_target_month(spark, example, tmp_path):
    issues_df, notes_df = example
    products.publish_timesheets(issues_df, notes_df, str(tmp_path), 2021, 2)
    products.publish_timesheets(issues_df, notes_df, str(tmp_path), 2022, 1)
    products.publish_timesheets(
        issues_df, notes_df.where("author.name = 'Bob'"), str(tmp_path), 2022, 1
    )
    timesheets_df = products.read_timesheets(spark, str(tmp_path))
    assert set(collect_rows(timesheets_df, "year(day)", "author")) == {
        (2021, "Ann"),
        (2021, "Bob"),
        (2022, "Bob"),
    }


@pytest.mark.parametrize("job", [products.publish_ledger, products.publish_snapshot])
def test_strict_mode_writes_nothing_on_invalid_value(spark, example, tmp_path, job):
    notes_df = table(spark, "notes", [make_note(1, 1, "2021-01-01", "/projects many")])
    with pytest.raises(BadValuesError, match="/projects many"):
        job(example[0], notes_df, str(tmp_path), strict=True)
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("search", "message"),
    [("n.rth", "No tracker"), ("DESK", "north/Desk\n  south/desk")],
)
def test_rejects_unknown_or_ambiguous_tracker(spark, tmp_path, caplog, search, message):
    input_dir = write_tables(tmp_path / "in", trackers=TRACKERS, issues=ISSUES)
    output_dir = tmp_path / "out"
    assert tracker_ledger(spark, input_dir, search, str(output_dir)).collect() == []
    assert message in caplog.text
    with pytest.raises(TrackerLookupError, match=message):
        tracker_ledger(spark, input_dir, search, str(output_dir), must_match=True)
    assert not output_dir.exists()


def test_ambiguous_tracker_error_reports_all_matching_paths(spark, monkeypatch):
    paths = [f"team{n:03}/desk" for n in range(150)]
    trackers_df = table(
        spark,
        "trackers",
        [
            {"project_id": n, "path_with_namespace": path}
            for n, path in enumerate(paths)
        ],
    )
    with pytest.raises(TrackerLookupError) as exc_info:
        trackers.find_tracker(trackers_df, "desk")
    assert str(exc_info.value).split()[-150:] == paths
    monkeypatch.setattr(trackers, "_PATHS_IN_MESSAGE", 10)
    with pytest.raises(TrackerLookupError, match="150 trackers") as exc_info:
        trackers.find_tracker(trackers_df, "desk")
    assert (
        sorted(
            path
            for (path,) in collect_rows(
                spark.read.text(str(exc_info.value).split()[-1])
            )
        )
        == paths
    )


def test_rebuilds_single_tracker_model_from_snapshot(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        trackers=TRACKERS,
        issues=[*ISSUES, make_issue(1, project_id=2)],
        notes=NOTES,
    )
    output_dir = f"{tmp_path}/out"
    assert collect_rows(
        project_model(spark, input_dir, output_dir, tracker="south"),
        "project_id",
        "timesaved",
    ) == [(2, None)]
    rebuilt_df = project_model(
        spark, f"{tmp_path}/gone", output_dir, without=["kpis"], tables_only=True
    )
    assert (
        collect_rows(rebuilt_df, "project_id", "iid") == [(2, 1)]
        and "timesaved" not in rebuilt_df.columns
    )


def test_rejected_tracker_retains_previously_published_rows(spark, tmp_path):
    def publish_issues(*issues):
        tables = (
            table(spark, "trackers", TRACKERS),
            table(spark, "issues", issues),
            table(spark, "notes", []),
        )
        return sorted(collect_rows(publish_clean_trackers(*tables, str(tmp_path))))

    publish_issues(make_issue(1), make_issue(2), make_issue(1, project_id=2))
    validation_results = publish_issues(
        make_issue(1, title="New"),
        make_issue(1, project_id=2, title="New", labels=["Size::Huge"]),
    )
    assert validation_results == [
        (1, "north/Desk", 1, 0, 0, None, True, 1),
        (2, "south/desk", 1, 1, 1, 1, False, 0),
    ]
    published_df = published_project_store(spark, str(tmp_path)).read()
    assert sorted(collect_rows(published_df, "project_id", "iid", "title")) == [
        (1, 1, "New"),
        (2, 1, "Project 1"),
    ]
    assert collect_rows(
        read_published_table(spark, f"{tmp_path}/rejects"), "project_id", "text"
    ) == [(2, "Huge")]


def test_refresh_resumes_after_interruption_and_rebuilds_on_new_input(
    spark, tmp_path, monkeypatch
):
    input_dir = write_tables(tmp_path / "in", issues=ISSUES, notes=NOTES)
    output_dir = tmp_path / "out"

    def run_refresh(*product_names):
        return dict(
            collect_rows(
                refresh.full_refresh(
                    spark,
                    input_dir,
                    str(output_dir),
                    2021,
                    2,
                    product_names or refresh.PRODUCTS,
                )
            )
        )

    def write_partial_and_fail(ledger_df, path, schema):
        write_ledger(ledger_df.where("iid = 1"), path, schema)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "write_ledger", write_partial_and_fail)
        run_refresh()
    releases_after_failure = list_releases(output_dir)
    counts = run_refresh()
    assert len(counts) == 13
    assert (
        counts["ledger"],
        counts["projects"],
        counts["timesheets"],
        counts["rejects"],
    ) == (14, 4, 140, 0)
    releases_after_restart = list_releases(output_dir)
    assert [
        path.parts[0] for path in releases_after_restart - releases_after_failure
    ] == ["ledger"]

    assert run_refresh() == counts
    assert list_releases(output_dir) == releases_after_restart

    write_rows(f"{input_dir}/notes.parquet", "notes", NOTES[:1])
    assert run_refresh("ledger") == {"ledger": 5}


def test_refresh_validates_schemas_before_writing(spark, example, tmp_path):
    issues_df, notes_df = example
    issues_df.selectExpr("* EXCEPT (iid)", "CAST(iid AS STRING) AS iid").write.parquet(
        f"{tmp_path}/issues.parquet"
    )
    missing_author_name_df = notes_df.selectExpr(
        "* EXCEPT (author)", "struct(author.username) AS author"
    )
    missing_author_name_df.write.parquet(f"{tmp_path}/notes.parquet")
    with pytest.raises(
        SchemaError,
        match="issues.iid is string, not bigint; notes.author.name is missing",
    ):
        refresh.full_refresh(spark, str(tmp_path), f"{tmp_path}/out", 2021, 2)
    assert not (tmp_path / "out").exists()


def test_every_query_is_documented_exactly_once():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"(?m)^\| `(\w+)` \|", guide)) == sorted(QUERIES)


def test_cli_saves_results_and_exits_on_invalid_input(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", trackers=TRACKERS, issues=ISSUES, notes=NOTES
    )
    cli.main(
        [
            "custom_commands",
            input_dir,
            "--definitions",
            "papers:int:~publications?",
            "--save",
            f"{tmp_path}/out",
        ]
    )
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/out"), "note_id", "name", "number_value"
    ) == [(104, "papers", 2)]
    with pytest.raises(SystemExit, match="ambiguous"):
        cli.main(["tracker_ledger", input_dir, "--search", "desk", "--must-match"])
    with pytest.raises(SystemExit, match="input table issues is missing"):
        cli.main(["time_per_unit", str(tmp_path)])


def test_timesheet_csv_is_sorted_by_day(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", trackers=TRACKERS, issues=ISSUES, notes=NOTES
    )
    filter_args = [
        "--name",
        "Bob",
        "--year",
        "2021",
        "--month",
        "2",
        "--tracker",
        "north",
    ]
    cli.main(
        [
            "timesheet_person_month",
            input_dir,
            *filter_args,
            "--save",
            f"{tmp_path}/out",
            "--format",
            "csv",
        ]
    )
    lines = [
        line
        for path in sorted(tmp_path.glob("out/*.csv"))
        for line in path.read_text().splitlines()
    ]
    assert lines[:2] == ["day,funding,is_base,hours", "2021-02-01,Project,false,0.0"]
    assert lines[-2:] == ["2021-02-28,Project,false,4.0", "2021-02-28,Base,true,3.25"]


def test_refresh_builds_ledger_once_for_export_and_report(spark, tmp_path, monkeypatch):
    built_ledgers = []

    def spy_build_ledger(*args):
        built_ledgers.append(build_ledger(*args))
        return built_ledgers[-1]

    monkeypatch.setattr(refresh, "build_ledger", spy_build_ledger)
    input_dir = write_tables(tmp_path / "in", issues=ISSUES, notes=NOTES)
    QUERIES["full_refresh"](
        spark, input_dir, f"{tmp_path}/out", products=["report", "ledger"]
    )
    assert len(built_ledgers) == 1
    for name, expected_df in (
        products.publish_report(built_ledgers[0], f"{tmp_path}/direct")
        ._asdict()
        .items()
    ):
        assert_same_rows(
            collect_rows(
                read_published_table(spark, f"{tmp_path}/out/report/all/{name}")
            ),
            collect_rows(expected_df),
        )
