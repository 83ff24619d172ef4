"""Test export and ledger archive loading against reference parsers built on Python's json and csv modules."""

import csv
import io
import json
import random
import re
from collections import Counter
from datetime import date, datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from effortbook.plans import ingest
from effortbook.queries import loading
from effortbook.queries.plain_sql import render_plain_sql
from effortbook.schemas import BOOLEAN, LONG, TIMESTAMP
from effortbook.sources.exports import read_issues, read_notes
from effortbook.sources.ledger_csv import (
    ARCHIVE_FIELDS,
    parse_ledger_files,
    read_ledger_archive,
)
from effortbook.sources.tables import read_published_table, read_table
from tests.support import (
    assert_same_rows,
    read_rows,
    collect_rows,
    run_sql,
    settings,
    table,
    write_tables,
)

NOTE = {
    "note_id": 1,
    "project_id": 1,
    "iid": 1,
    "created_at": "2023-03-12T02:30:00Z",
    "body": "added 1h of time spent",
}
ISSUE = {
    "issue_id": 1,
    "project_id": 1,
    "iid": 1,
    "created_at": NOTE["created_at"],
    "updated_at": NOTE["created_at"],
}
SNAPSHOT_TIMESTAMP = "2023-05-27 00:00:00+03:00"

# Synthetic test data: deliberately malformed export lines and CSV files.
MALFORMED_LINES = [
    None,
    "",
    " ",
    "null",
    "[]",
    "7",
    "<html>Bad gateway</html>",
    '{"message": "too many requests"}',
]
NOTE_LINES = [
    json.dumps(NOTE | {"body": "superseded"}),
    json.dumps(NOTE | {"author": {"name": ' Zoë, "Z" ', "username": 5}}),
    json.dumps(
        NOTE | {"note_id": 2**63 - 1, "author": "Ann", "body": "/timesaved 1d\r\n🙂\\"}
    )
    + " \r",
    json.dumps(
        NOTE
        | {
            "note_id": 3,
            "iid": 99,
            "body": "",
            "created_at": "2023-11-05T01:30:00.123456-05:00",
        }
    ),
    *(
        json.dumps(NOTE | {"note_id": 10 + n, "body": body})
        for n, body in enumerate([5, True, ["x"], {"a": 1}, None])
    ),
    *(
        json.dumps(NOTE | {"note_id": bad})
        for bad in (2**63, 4.0, "4", True, None, [4], 1e3)
    ),
    *(
        json.dumps(NOTE | {"created_at": bad})
        for bad in ("2023-02-30T10:00:00Z", "2023-01-01T10:00:00", 5)
    ),
    *(json.dumps(NOTE) + suffix for suffix in ("x", "}", json.dumps(NOTE))),
    *(
        json.dumps(NOTE | {"note_id": 20}) + suffix
        for suffix in (',"x":1', ',"complete":true} <html>', "]")
    ),
    'null,"line":' + json.dumps(NOTE | {"note_id": 21}),
    json.dumps(NOTE | {"note_id": 22})[:-1]
    + ', "author": {"name": "A", "username": 5, "id": 1, "id": 1}}',
    json.dumps(NOTE)[:-1],
    json.dumps([NOTE]),
    str(NOTE),
    *MALFORMED_LINES,
]
ISSUE_LINES = [
    json.dumps(
        ISSUE
        | {
            "title": "newest",
            "labels": ["Unit::A"],
            "updated_at": "2023-03-12T00:00:00-05:00",
        }
    ),
    json.dumps(ISSUE | {"title": "later download of an older version"}),
    json.dumps(ISSUE | {"iid": 2, "title": "first of a tie"}),
    json.dumps(
        ISSUE
        | {
            "iid": 2,
            "title": 7,
            "due_date": "2024-02-29",
            "time_stats": {"time_estimate": "1"},
        }
    ),
    json.dumps(
        ISSUE
        | {
            "iid": 3,
            "labels": ["a", None, 5],
            "assignees": [{"username": "a"}, None, {}, "b"],
        }
    ),
    json.dumps(
        ISSUE
        | {
            "iid": 4,
            "labels": "a",
            "assignees": {},
            "due_date": "2024-2-9",
            "time_stats": [1],
        }
    ),
    json.dumps(ISSUE | {"iid": 5, "updated_at": None}),
    json.dumps(ISSUE | {"iid": 6})[:-1]
    + ', "assignees": [{"username": "a", "id": 1, "id": 1}, "b", null]}',
    *MALFORMED_LINES,
]
CSV_CONTENTS = [
    None,
    "",
    "iid,time\n",
    f"unit\nA\n{SNAPSHOT_TIMESTAMP}",
    "\N{ZERO WIDTH NO-BREAK SPACE}"
    f'"time",remarks,iid,project,is_closed\r\n\r\n{SNAPSHOT_TIMESTAMP},x,1.0,"a,""b""\r\n\r\nc\\",TRUE\r\n{SNAPSHOT_TIMESTAMP},,-2,"",yes\r\n',
    f'iid,time,unit,author,time_spent,timesaved,Project\n1,{SNAPSHOT_TIMESTAMP}, A ,5" disk,3600.0,60,x\n1,{SNAPSHOT_TIMESTAMP}, A ,,1.5,+1,x\n'
    f"2,{SNAPSHOT_TIMESTAMP},B\n3,{SNAPSHOT_TIMESTAMP},B,,,,,\nx,{SNAPSHOT_TIMESTAMP},B,,,,\n4,2023-05-27 00:00:00,B,,,,\n"
    f"5,2023-11-05 06:30:00.5+00:00,B,Bo,{'9' * 20},7200,",
]


@pytest.fixture(scope="module")
def damaged_data(tmp_path_factory):
    def make_export_lines(payloads):
        return [
            {"line_id": n, "file_name": f"page-{n // 5}", "payload": text}
            for n, text in enumerate(payloads)
        ]

    return write_tables(
        tmp_path_factory.mktemp("damaged"),
        issue_export=make_export_lines(ISSUE_LINES),
        note_export=make_export_lines(NOTE_LINES),
        ledger_files=[
            {"project_id": n, "file_name": f"{n}.csv", "content": text}
            for n, text in enumerate(CSV_CONTENTS)
        ],
    )


@pytest.fixture(params=["sample_data", "damaged_data"])
def folder(request):
    return request.getfixturevalue(request.param)


def get_if_type(expected_type, value):
    is_valid = type(value) is expected_type and (
        expected_type is not int or -(2**63) <= value < 2**63
    )
    return value if is_valid else None


def get_typed_field(value, name, expected_type):
    return get_if_type(expected_type, (get_if_type(dict, value) or {}).get(name))


def try_parse(text, pattern, parse):
    try:
        return parse(text) if re.fullmatch(pattern, text or "") else None
    except ValueError:
        return None


def parse_utc_timestamp(text):
    timestamp = try_parse(
        text,
        r"\d{4}-\d\d-\d\d.\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)",
        datetime.fromisoformat,
    )
    return timestamp and timestamp.astimezone(timezone.utc).replace(tzinfo=None)


def as_note(found):
    row = {
        name: get_typed_field(found, name, int)
        for name in ("note_id", "project_id", "iid")
    }
    row["created_at"] = parse_utc_timestamp(get_typed_field(found, "created_at", str))
    if None in row.values():
        return None
    author = {
        name: get_typed_field(found.get("author"), name, str)
        for name in ("name", "username")
    }
    return row | {"author": author, "body": get_typed_field(found, "body", str)}


def as_issue(found):
    ids = {
        name: get_typed_field(found, name, int)
        for name in ("issue_id", "project_id", "iid")
    }
    timestamps = {
        name: parse_utc_timestamp(get_typed_field(found, name, str))
        for name in ("created_at", "updated_at")
    }
    if None in (ids | timestamps).values():
        return None
    assignees = get_typed_field(found, "assignees", list)
    labels = get_typed_field(found, "labels", list)
    return {
        **ids,
        **{name: get_typed_field(found, name, str) for name in ("title", "state")},
        **timestamps,
        "due_date": try_parse(
            get_typed_field(found, "due_date", str),
            r"\d{4}-\d\d-\d\d",
            date.fromisoformat,
        ),
        "time_stats": {
            n: get_typed_field(found.get("time_stats"), n, int)
            for n in ("time_estimate", "total_time_spent")
        },
        "assignees": assignees
        and [
            {"username": get_typed_field(assignee, "username", str)}
            for assignee in assignees
        ],
        "labels": labels and [get_if_type(str, label) for label in labels],
        "description": get_typed_field(found, "description", str),
    }


def read_export(folder, source):
    """Return all lines with their parsed records (None if invalid), and the latest valid line per key."""
    lines = sorted(read_rows(folder, source), key=lambda line: line["line_id"])
    latest_by_key = {}
    for line in lines:
        try:
            row = (as_issue if source == "issue_export" else as_note)(
                json.loads(line["payload"] or "")
            )
        except json.JSONDecodeError:
            row = None
        line["record"] = row
        if row and source == "note_export":
            latest_by_key[row["note_id"]] = line
        elif (
            row
            and row["updated_at"]
            >= latest_by_key.get((row["project_id"], row["iid"]), line)["record"][
                "updated_at"
            ]
        ):
            latest_by_key[row["project_id"], row["iid"]] = line
    return lines, latest_by_key


def load_expected_records(folder, source):
    return [line["record"] for line in read_export(folder, source)[1].values()]


def flat(row):
    values = []
    for name, value in row.items():
        if name == "assignees":
            value = value and [assignee["username"] for assignee in value]
        values.extend(value.values() if isinstance(value, dict) else [value])
    return tuple(values)


def parse_cell(text, data_type):
    if data_type == LONG:
        return try_parse(
            text,
            r"-?[0-9]+(\.0)?",
            lambda digits: get_if_type(int, int(digits.removesuffix(".0"))),
        )
    if data_type == BOOLEAN:
        return {"true": True, "false": False}.get(text.lower())
    return parse_utc_timestamp(text) if data_type == TIMESTAMP else text or None


def read_archived_rows(folder):
    rows = []
    for file in read_rows(folder, "ledger_files"):
        text = (file["content"] or "").encode().decode("utf-8-sig")
        header, *records = [
            cells for cells in csv.reader(io.StringIO(text, newline="")) if cells
        ] or [[]]
        for record_no, cells in enumerate(records, 1):
            cells_by_column = dict(zip(header, cells))
            row = {
                field.name: parse_cell(
                    cells_by_column.get(field.name, ""), field.dataType
                )
                for field in ARCHIVE_FIELDS
            }
            if len(cells) == len(header) and row["iid"] is not None and row["time"]:
                rows.append(
                    {"project_id": file["project_id"], "record_no": record_no, **row}
                )
    return rows


@pytest.mark.parametrize("name", ["issue", "note"])
def test_ingest(spark, folder, tmp_path, name):
    result = getattr(loading, f"ingest_{name}s")(spark, folder, str(tmp_path))
    assert_same_rows(
        collect_rows(result),
        list(map(flat, load_expected_records(folder, f"{name}_export"))),
    )
    lines, _ = read_export(folder, f"{name}_export")
    quarantine = read_published_table(spark, f"{tmp_path}/quarantine/{name}s")
    assert_same_rows(
        collect_rows(
            quarantine, "line_id", "file_name", "payload", "reason IS NOT NULL"
        ),
        [
            (line["line_id"], line["file_name"], line["payload"], True)
            for line in lines
            if not line["record"]
        ],
    )


def test_ingest_is_idempotent_and_output_is_readable_as_input_table(
    spark, damaged_data, tmp_path
):
    lines = read_table(spark, damaged_data, "note_export")
    first_run_rows = collect_rows(ingest.ingest_notes(lines, str(tmp_path)))
    ingest.ingest_notes(lines, str(tmp_path))
    assert_same_rows(
        collect_rows(read_table(spark, str(tmp_path), "notes")), first_run_rows
    )
    assert {
        reason
        for (reason,) in collect_rows(
            read_published_table(spark, f"{tmp_path}/quarantine/notes"), "reason"
        )
    } == {
        "empty line",
        "not complete JSON",
        "not a JSON object",
        "missing or bad note_id",
        "missing or bad created_at",
    }


def test_ingest_audit(spark, folder):
    counts_by_file = {}
    _, known_issues = read_export(folder, "issue_export")
    for source in ("issue_export", "note_export"):
        lines, latest_by_key = read_export(folder, source)
        latest_line_ids = {line["line_id"] for line in latest_by_key.values()}
        for line in lines:
            row = line["record"]
            if line["line_id"] in latest_line_ids:
                outcome = (
                    "loaded"
                    if (row["project_id"], row["iid"]) in known_issues
                    else "orphaned"
                )
            else:
                outcome = "superseded" if row else "invalid"
            counts_by_file.setdefault((source, line["file_name"]), Counter()).update(
                ["lines", outcome]
            )
    columns = ["lines", "invalid", "superseded", "orphaned", "loaded"]
    expected = [
        (*file_key, *(counts[name] for name in columns))
        for file_key, counts in counts_by_file.items()
    ]
    assert_same_rows(collect_rows(loading.ingest_audit(spark, folder)), expected)


def test_export_to_report(spark, folder, tmp_path):
    tables_dir = write_tables(
        tmp_path,
        issues=load_expected_records(folder, "issue_export"),
        notes=load_expected_records(folder, "note_export"),
    )
    ledger_sql = (
        f"SELECT *, NULL::BIGINT AS report_id FROM ({render_plain_sql('ledger_build')})"
    )
    _, expected = run_sql(
        tables_dir,
        f"WITH ledger AS ({ledger_sql}) SELECT * FROM ({render_plain_sql('stacked_report')})",
    )
    assert_same_rows(collect_rows(loading.export_to_report(spark, folder)), expected)


def test_read_ledger_files(spark, folder):
    expected = [tuple(row.values()) for row in read_archived_rows(folder)]
    assert_same_rows(collect_rows(loading.read_ledger_files(spark, folder)), expected)


def test_report_from_ledger_files(spark, folder, tmp_path):
    pq.write_table(
        pa.Table.from_pylist(read_archived_rows(folder)), tmp_path / "rows.parquet"
    )
    ledger_sql = f"SELECT *, project_id AS report_id FROM '{tmp_path}/rows.parquet'"
    _, expected = run_sql(
        folder,
        f"WITH ledger AS ({ledger_sql}) SELECT * FROM ({render_plain_sql('stacked_report')})",
    )
    assert_same_rows(
        collect_rows(loading.report_from_ledger_files(spark, folder)), expected
    )


def test_consolidated_ledger(spark, sample_data, tmp_path):
    table_names = (
        "trackers",
        "issues",
        "notes",
        "issue_export",
        "note_export",
        "ledger_files",
    )
    inputs = {name: read_rows(sample_data, name) for name in table_names}
    exported_issues = load_expected_records(sample_data, "issue_export")
    archive_files = [file for file in inputs["ledger_files"] if file["content"]]
    inputs["issues"].append(exported_issues[0] | {"issue_id": -1})
    archive_files[0]["project_id"], archive_files[1]["project_id"] = (
        inputs["issues"][0]["project_id"],
        exported_issues[-1]["project_id"],
    )
    folder = write_tables(tmp_path / "all", **inputs)
    exports_dir = write_tables(
        tmp_path / "exports",
        issues=exported_issues,
        notes=load_expected_records(folder, "note_export"),
    )

    def build_ledger_rows(tables_dir):
        columns, rows = run_sql(tables_dir, render_plain_sql("ledger_build"))
        return [dict(zip(columns, row)) for row in rows]

    sources = {
        "live": build_ledger_rows(folder),
        "export": build_ledger_rows(exports_dir),
        "archive": read_archived_rows(folder),
    }
    preferred_source = {}
    candidates = [
        row | {"source": source} for source, rows in sources.items() for row in rows
    ]
    consolidated = [
        row
        for row in candidates
        if preferred_source.setdefault(row["project_id"], row["source"])
        == row["source"]
    ]
    assert len(consolidated) < len(candidates)
    pq.write_table(pa.Table.from_pylist(consolidated), tmp_path / "joint.parquet")
    summary_sql = f"""SELECT project_id, path_with_namespace, coalesce(source, 'none'),
            year(time AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Helsinki'), nullif(unit, ''),
            count(iid), count(DISTINCT iid), coalesce(sum(time_spent), 0), coalesce(sum(timesaved), 0)
        FROM '{tmp_path}/joint.parquet' FULL JOIN trackers USING (project_id) GROUP BY ALL"""
    assert_same_rows(
        collect_rows(loading.consolidated_ledger(spark, folder)),
        run_sql(folder, summary_sql)[1],
    )


def test_malformed_records_are_quarantined(spark, damaged_data, tmp_path):
    loading.read_ledger_files(spark, damaged_data, str(tmp_path))
    quarantine = read_published_table(
        spark, f"{tmp_path}/quarantine/archived_ledger"
    ).where("file_name = '5.csv'")
    assert sorted(
        collect_rows(quarantine, "record_no", "reason", "left(record, 1)")
    ) == [
        (3, "wrong number of fields", "2"),
        (4, "wrong number of fields", "3"),
        (5, "unreadable iid", "x"),
        (6, "unreadable time", "4"),
    ]


def test_unterminated_quote_invalidates_only_one_record(spark):
    long_title = 'ab""' * 50_000
    content = f'iid,project,time\n1,"{long_title}",{SNAPSHOT_TIMESTAMP}\n2,"cut\n3,whole,{SNAPSHOT_TIMESTAMP}\n'
    parsed = parse_ledger_files(
        table(
            spark,
            "ledger_files",
            [{"project_id": 1, "file_name": "f", "content": content}],
        )
    )
    assert sorted(
        collect_rows(parsed.where("reason IS NULL"), "iid", "length(project)")
    ) == [(1, 150_000), (3, 5)]


def test_unterminated_quote_is_not_closed_by_later_record(spark):
    content = f'iid,project,time\n2,"cut\n3,whole,{SNAPSHOT_TIMESTAMP}\n4,"quoted",{SNAPSHOT_TIMESTAMP}\n'
    parsed = parse_ledger_files(
        table(
            spark,
            "ledger_files",
            [{"project_id": 1, "file_name": "f", "content": content}],
        )
    )
    assert sorted(collect_rows(parsed, "iid", "reason")) == [
        (2, "wrong number of fields"),
        (3, None),
        (4, None),
    ]


def test_export_files_are_read_in_file_name_order(spark, tmp_path):
    (tmp_path / "page-2.jsonl").write_text(
        "\n".join(json.dumps(NOTE | {"body": body}) for body in ("third", "last"))
    )
    (tmp_path / "page-1.jsonl").write_text(
        json.dumps(NOTE | {"body": "first"}) + "\n" + json.dumps(ISSUE)
    )
    assert collect_rows(read_notes(spark, str(tmp_path)), "note_id", "body") == [
        (1, "last")
    ]
    assert collect_rows(read_issues(spark, str(tmp_path)), "issue_id") == [(1,)]


def test_archived_files_are_read_from_disk(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"iid,time\n1,{SNAPSHOT_TIMESTAMP}\n")
    (tmp_path / "b.csv").write_text(
        f"time,iid\n{SNAPSHOT_TIMESTAMP},2\n", encoding="utf-8-sig"
    )
    parsed = parse_ledger_files(read_ledger_archive(spark, str(tmp_path)))
    assert sorted(collect_rows(parsed, "right(file_name, 5)", "iid", "reason")) == [
        ("a.csv", 1, None),
        ("b.csv", 2, None),
    ]


def test_split_file_reads_match_whole_file_reads(spark, cluster_like, tmp_path):
    # Synthetic files with random sequences of quotes, commas and line endings.
    rng = random.Random(0)
    tokens = [
        '"',
        '""',
        ',"',
        '",',
        '"\n',
        '\n"',
        ",",
        "\n",
        "\n",
        "\r\n",
        "\ra",
        "a",
        "ä",
    ]
    contents = [
        "".join(rng.choices(tokens, k=length)) for length in [*range(60), 6_000]
    ] + CSV_CONTENTS[1:]
    for index, content in enumerate(contents):
        (tmp_path / f"{index}.csv").write_bytes(content.encode())
    whole_files = table(
        spark,
        "ledger_files",
        [{"file_name": f"{n}.csv", "content": text} for n, text in enumerate(contents)],
    )
    columns = [
        "substring_index(file_name, '/', -1)",
        "* EXCEPT (project_id, file_name)",
    ]
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        rows_from_splits = collect_rows(
            parse_ledger_files(read_ledger_archive(spark, str(tmp_path))), *columns
        )
    assert_same_rows(
        rows_from_splits, collect_rows(parse_ledger_files(whole_files), *columns)
    )
    assert sum("\n" in row[2] for row in rows_from_splits) > 100


def test_jobs_accept_raw_file_directories_and_report_stage_runs_independently(
    spark, tmp_path
):
    contents = {
        "issue_export": json.dumps(ISSUE | {"labels": ["Unit::A"]}),
        "note_export": json.dumps(NOTE) + "\n{",
        "ledger_files": f"iid,unit,time,time_spent\n1,B,{SNAPSHOT_TIMESTAMP},60\n",
    }
    for name, text in contents.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "page").write_text(text)

    def collect_unit_seconds(report):
        return collect_rows(report.where("dataset = 'unit_seconds'"), "unit", "value")

    source, output = str(tmp_path), f"{tmp_path}/out"
    assert collect_unit_seconds(
        loading.export_to_report(spark, source, output=output)
    ) == [("A", 3600)]
    assert collect_unit_seconds(
        loading.export_to_report(spark, f"{source}/gone", 2023, output, True)
    ) == [("A", 3600)]
    assert collect_rows(
        loading.read_ledger_files(spark, source), "unit", "time_spent"
    ) == [("B", 60)]
    audit = collect_rows(
        loading.ingest_audit(spark, source), "source", "invalid", "loaded"
    )
    assert sorted(audit) == [("issue_export", 0, 1), ("note_export", 1, 1)]
