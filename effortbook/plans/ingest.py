"""Jobs that ingest raw exports and archived ledgers into typed tables.

The input is parsed once. Valid records go to a typed table and invalid records to `quarantine`, with a reason.
Both tables are fully overwritten, so ingestion is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from effortbook.concurrency import run_concurrently
from effortbook.conventions import LOCAL_ZONE
from effortbook.operators.reports import Report
from effortbook.plans.products import publish_ledger, publish_report
from effortbook.sources.exports import (
    ISSUE_EXPORT,
    NOTE_EXPORT,
    ExportSpec,
    invalid_lines,
    get_latest_valid_records,
    parse_export,
)
from effortbook.sources.ledger_csv import (
    invalid_records,
    parse_ledger_files,
    read_ledger,
    valid_records,
)
from effortbook.sources.tables import publish_table
from effortbook.workspace import materialize


def _materialize_parsed(parsed: DataFrame, raw_column: str) -> DataFrame:
    """Materialize parsed rows, keeping the raw text only for invalid rows."""
    return materialize(
        parsed.withColumn(raw_column, expr(f"IF(reason IS NULL, NULL, {raw_column})"))
    )


def _publish_with_quarantine(
    valid: DataFrame, invalid: DataFrame, output: str, table_name: str
) -> DataFrame:
    steps = {
        "valid": lambda: publish_table(valid, f"{output}/{table_name}"),
        "invalid": lambda: publish_table(invalid, f"{output}/quarantine/{table_name}"),
    }
    return run_concurrently(valid.sparkSession, steps)["valid"]


def _ingest(
    lines: DataFrame, spec: ExportSpec, output: str, table_name: str
) -> DataFrame:
    parsed = _materialize_parsed(parse_export(lines, spec), "payload")
    return _publish_with_quarantine(
        get_latest_valid_records(parsed, spec),
        invalid_lines(parsed),
        output,
        table_name,
    )


def ingest_issues(lines: DataFrame, output: str) -> DataFrame:
    """Ingest export lines into the `issues` table under `output` for downstream jobs."""
    return _ingest(lines, ISSUE_EXPORT, output, "issues")


def ingest_notes(lines: DataFrame, output: str) -> DataFrame:
    """Ingest export lines into the `notes` table under `output` for downstream jobs."""
    return _ingest(lines, NOTE_EXPORT, output, "notes")


def ingest_exports(
    issue_lines: DataFrame, note_lines: DataFrame, output: str
) -> tuple[DataFrame, DataFrame]:
    """Ingest both exports and return the issues and the notes."""
    steps = {
        "issues": lambda: ingest_issues(issue_lines, output),
        "notes": lambda: ingest_notes(note_lines, output),
    }
    tables = run_concurrently(issue_lines.sparkSession, steps)
    return tables["issues"], tables["notes"]


def ledger_from_exports(
    issue_lines: DataFrame, note_lines: DataFrame, output: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Ingest both exports and write their CSV ledger (stage one of the export-to-report pipeline)."""
    return publish_ledger(
        *ingest_exports(issue_lines, note_lines, output), output, zone
    )


def report_from_ledger(
    spark: SparkSession,
    source: str,
    output: str,
    year: int | None = None,
    zone: str = LOCAL_ZONE,
) -> Report:
    """Publish a report using only the CSV ledger in `source` (stage two of the export-to-report pipeline)."""
    return publish_report(
        read_ledger(spark, f"{source}/ledger"), output, year, zone=zone
    )


def ingest_ledger_files(files: DataFrame, output: str) -> DataFrame:
    """Ingest archived CSV ledgers into the `archived_ledger` table, parsing each file with its own header."""
    parsed = _materialize_parsed(parse_ledger_files(files), "record")
    return _publish_with_quarantine(
        valid_records(parsed), invalid_records(parsed), output, "archived_ledger"
    )


def report_from_ledger_files(
    files: DataFrame, output: str, year: int | None = None, zone: str = LOCAL_ZONE
) -> Report:
    """Ingest archived CSV ledgers and publish a report grouped by tracker."""
    return publish_report(
        ingest_ledger_files(files, output), output, year, by=["project_id"], zone=zone
    )
