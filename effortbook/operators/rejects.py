"""Data quality checks that list or raise on invalid values, which other transforms treat as null."""

from pyspark.sql import DataFrame

from effortbook.conventions import SIZE_SECONDS
from effortbook.functions.commands import STANDARD_KPIS, Kpis
from effortbook.functions.sql import is_one_of
from effortbook.operators.commands import extract_commands
from effortbook.operators.joins import semi_join, union_by_name
from effortbook.operators.labels import classify_labels
from effortbook.operators.notes import (
    BAD_DATE,
    BAD_DURATION,
    parse_entry_notes,
    deduplicate_notes,
)
from effortbook.operators.projects import build_project_headers
from effortbook.schemas import ISSUE_KEY

_NULL_NOTE_ID = "CAST(NULL AS BIGINT) AS note_id"
_MAX_ERROR_EXAMPLES = 5


class BadValuesError(ValueError):
    """Raised in strict mode when the input contains invalid values."""


def _find_invalid_entries(issues: DataFrame, notes: DataFrame) -> DataFrame:
    error_kinds = f"array(IF({BAD_DURATION}, 'entry_duration', NULL), IF({BAD_DATE}, 'entry_date', NULL))"
    invalid_notes = deduplicate_notes(
        parse_entry_notes(notes).where(f"({BAD_DURATION}) OR ({BAD_DATE})")
    )
    rejects = invalid_notes.selectExpr(
        *ISSUE_KEY,
        "note_id",
        f"explode({error_kinds}) AS kind",
        "0 AS position",
        "body AS text",
    )
    return semi_join(rejects.where("kind IS NOT NULL"), issues.select(*ISSUE_KEY))


def _find_invalid_kpis(issues: DataFrame, notes: DataFrame, kpis: Kpis) -> DataFrame:
    is_time_kpi = is_one_of(
        "name", [command.name for command in kpis.commands if command.type == "time"]
    )
    kind_expr = f"IF({is_time_kpi}, 'kpi_duration', 'kpi_integer') AS kind"
    invalid_kpis = extract_commands(
        issues, notes, kpis.commands, kpis.ignore_case
    ).where("number_value IS NULL")
    return invalid_kpis.selectExpr(
        *ISSUE_KEY, "note_id", kind_expr, "line_no AS position", "line AS text"
    )


def _find_invalid_labels(issues: DataFrame) -> DataFrame:
    malformed_labels = classify_labels(issues).where("malformed")
    return malformed_labels.selectExpr(
        *ISSUE_KEY, _NULL_NOTE_ID, "'label' AS kind", "position", "value AS text"
    )


def _find_invalid_sizes(issues: DataFrame) -> DataFrame:
    unknown_sizes = build_project_headers(issues).where(
        f"NOT {is_one_of('size', SIZE_SECONDS)}"
    )
    return unknown_sizes.selectExpr(
        *ISSUE_KEY, _NULL_NOTE_ID, "'size' AS kind", "0 AS position", "size AS text"
    )


def find_rejects(
    issues: DataFrame, notes: DataFrame, kpis: Kpis = STANDARD_KPIS
) -> DataFrame:
    """Return every invalid duration, date, number, label and size with its source location."""
    return union_by_name(
        _find_invalid_entries(issues, notes),
        _find_invalid_kpis(issues, notes, kpis),
        _find_invalid_labels(issues),
        _find_invalid_sizes(issues),
    )


def require_no_rejects(
    issues: DataFrame, notes: DataFrame, kpis: Kpis = STANDARD_KPIS
) -> None:
    """Raise `BadValuesError` with a few examples if the input contains invalid values."""
    examples = find_rejects(issues, notes, kpis).take(_MAX_ERROR_EXAMPLES)
    if examples:
        details = "".join(
            f"\n  {row.kind} in issue {row.project_id}#{row.iid}: {row.text!r}"
            for row in examples
        )
        raise BadValuesError(f"The input has bad values, among them:{details}")
