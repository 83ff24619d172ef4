"""Ingestion of exports, archived ledgers and change feeds.

Exports and archived ledgers can be either tables of raw text or directories of the original files.
"""

from pyspark.sql import DataFrame, SparkSession

from effortbook.analytics import downloads
from effortbook.operators.ledger import build_ledger
from effortbook.operators.notes import deduplicate_notes
from effortbook.operators.reports import union_report_datasets
from effortbook.operators.versions import (
    with_version_columns,
    flatten_issues,
    flatten_notes,
)
from effortbook.plans import consolidation, ingest, merges
from effortbook.queries import defaults
from effortbook.sources.arrivals import split_feed
from effortbook.sources.batch_table import INITIAL_LOAD
from effortbook.sources.exports import read_export_lines
from effortbook.sources.ledger_csv import read_ledger_archive
from effortbook.sources.tables import read_raw_input, read_table, read_tracker_data
from effortbook.workspace import make_unique_checkpoint_path


def _read_issue_lines(spark: SparkSession, source: str) -> DataFrame:
    return read_raw_input(spark, source, "issue_export", read_export_lines)


def _read_note_lines(spark: SparkSession, source: str) -> DataFrame:
    return read_raw_input(spark, source, "note_export", read_export_lines)


def _read_archive(spark: SparkSession, source: str) -> DataFrame:
    return read_raw_input(spark, source, "ledger_files", read_ledger_archive)


def ingest_issues(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the latest version of each exported issue into a typed table, and quarantine invalid lines."""
    return flatten_issues(
        ingest.ingest_issues(
            _read_issue_lines(spark, source),
            output or make_unique_checkpoint_path(spark),
        )
    )


def ingest_notes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Deduplicate exported notes, load them into a typed table, and quarantine invalid lines."""
    return flatten_notes(
        ingest.ingest_notes(
            _read_note_lines(spark, source),
            output or make_unique_checkpoint_path(spark),
        )
    )


def ingest_audit(spark: SparkSession, source: str) -> DataFrame:
    """Audit every exported line to identify files that must be downloaded again."""
    return downloads.ingest_audit(
        _read_issue_lines(spark, source), _read_note_lines(spark, source)
    )


def export_to_report(
    spark: SparkSession,
    source: str,
    year: int | None = None,
    output: str | None = None,
    report_only: bool = False,
) -> DataFrame:
    """Build the CSV ledger from the raw exports, then build the report from that ledger.

    If `report_only` is set, skip the first stage and build the report from the existing CSV in `output`.
    """
    output = output or make_unique_checkpoint_path(spark)
    if not report_only:
        ingest.ledger_from_exports(
            _read_issue_lines(spark, source), _read_note_lines(spark, source), output
        )
    return union_report_datasets(ingest.report_from_ledger(spark, output, output, year))


def read_ledger_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load archived CSV ledgers with varying schemas into one typed table."""
    return ingest.ingest_ledger_files(
        _read_archive(spark, source), output or make_unique_checkpoint_path(spark)
    )


def report_from_ledger_files(
    spark: SparkSession, source: str, year: int | None = None, output: str | None = None
) -> DataFrame:
    """Publish each archived tracker's report from its CSV ledger."""
    return union_report_datasets(
        ingest.report_from_ledger_files(
            _read_archive(spark, source),
            output or make_unique_checkpoint_path(spark),
            year,
        )
    )


def consolidated_ledger(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Consolidate live, exported and archived trackers into one ledger, and summarize each by year and unit."""
    live_data = read_tracker_data(spark, source)
    export_lines = (_read_issue_lines(spark, source), _read_note_lines(spark, source))
    ledger = consolidation.publish_consolidated_ledger(
        live_data,
        export_lines,
        _read_archive(spark, source),
        output or make_unique_checkpoint_path(spark),
    )
    return consolidation.summarize_trackers(
        read_table(spark, source, "trackers"), ledger
    )


def issues_upsert(
    spark: SparkSession,
    source: str,
    batches: int = defaults.BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Run the initial load of issues, then merge their change feed in batches."""
    store = merges.issue_store(spark, output or make_unique_checkpoint_path(spark))
    store.commit(
        with_version_columns(read_table(spark, source, "issues")), INITIAL_LOAD
    )
    for events in split_feed(read_table(spark, source, "issue_updates"), batches):
        merges.merge_feed(store, events)
    return flatten_issues(merges.read_active_rows(store))


def notes_upsert(
    spark: SparkSession,
    source: str,
    batches: int = defaults.BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Run the initial load of notes, then merge inserts, updates and deletes in batches."""
    store = merges.note_store(spark, output or make_unique_checkpoint_path(spark))
    store.commit(
        with_version_columns(deduplicate_notes(read_table(spark, source, "notes"))),
        INITIAL_LOAD,
    )
    for events in split_feed(read_table(spark, source, "note_updates"), batches):
        merges.merge_feed(store, events)
    return flatten_notes(merges.read_active_rows(store))


def ledger_incremental_refresh(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Create the ledger if it does not exist, refresh it from both change feeds, and return the changes."""
    issues, notes = read_tracker_data(spark, source)
    store = merges.ledger_store(spark, output or make_unique_checkpoint_path(spark))
    store.commit(build_ledger(issues, notes), INITIAL_LOAD)
    change_feeds = read_table(spark, source, "issue_updates"), read_table(
        spark, source, "note_updates"
    )
    return merges.refresh_ledger(store, issues, notes, *change_feeds)


def issue_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of issue state, unit, funding and status, and update it from the change feed."""
    output = output or make_unique_checkpoint_path(spark)
    merges.extend_history(
        with_version_columns(read_table(spark, source, "issues")), output
    )
    return merges.extend_history(read_table(spark, source, "issue_updates"), output)
