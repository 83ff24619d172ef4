"""Audit the ingestion outcome of each downloaded line to identify files that must be fetched again."""

from pyspark.sql import DataFrame

from effortbook.functions.sql import exprs
from effortbook.operators.joins import salted_issue_join, union_by_name
from effortbook.schemas import ISSUE_KEY
from effortbook.sources.exports import (
    ISSUE_EXPORT,
    NOTE_EXPORT,
    ExportSpec,
    get_latest_valid_lines,
    parse_export,
)
from effortbook.workspace import materialize


def _classify_lines(lines: DataFrame, spec: ExportSpec) -> DataFrame:
    columns = dict.fromkeys(
        ["file_name", "reason", *ISSUE_KEY, *spec.key, *spec.version_order]
    )
    return materialize(parse_export(lines, spec).selectExpr(*columns))


def ingest_audit(issue_lines: DataFrame, note_lines: DataFrame) -> DataFrame:
    """Count the invalid, superseded, orphaned and loaded lines in each downloaded file."""
    issues = _classify_lines(issue_lines, ISSUE_EXPORT)
    notes = _classify_lines(note_lines, NOTE_EXPORT)
    latest_issues = get_latest_valid_lines(
        issues, ISSUE_EXPORT, [*ISSUE_KEY, "file_name"]
    )
    latest_notes = salted_issue_join(
        get_latest_valid_lines(
            notes, NOTE_EXPORT, [*ISSUE_KEY, "note_id", "file_name"]
        ),
        latest_issues.selectExpr(*ISSUE_KEY, "'loaded' AS outcome"),
        notes,
        "left",
    )
    validity_expr = "IF(reason IS NULL, 'valid', 'invalid') AS outcome"
    outcomes = union_by_name(
        issues.selectExpr("'issue_export' AS source", "file_name", validity_expr),
        latest_issues.selectExpr(
            "'issue_export' AS source", "file_name", "'loaded' AS outcome"
        ),
        notes.selectExpr("'note_export' AS source", "file_name", validity_expr),
        latest_notes.selectExpr(
            "'note_export' AS source",
            "file_name",
            "coalesce(outcome, 'orphaned') AS outcome",
        ),
    )
    count_exprs = (
        f"count_if(outcome = '{name}') AS {name}"
        for name in ("valid", "invalid", "orphaned", "loaded")
    )
    return (
        outcomes.groupBy("source", "file_name")
        .agg(*exprs(*count_exprs))
        .selectExpr(
            "source",
            "file_name",
            "valid + invalid AS lines",
            "invalid",
            "valid - orphaned - loaded AS superseded",
            "orphaned",
            "loaded",
        )
    )
