"""Streaming jobs that process all available input and then stop.

If `output` is set, the job stores its checkpoint and tables there. Each run resumes from the checkpoint
and processes only new files in the input table, which suits scheduled runs. Otherwise, the whole table
is replayed through a new job. In both cases, `batches` is the approximate micro-batch count for the full table.
"""

from pyspark.sql import DataFrame, SparkSession

from effortbook.queries.defaults import BATCHES
from effortbook.sources.arrivals import follow_table, replay_table
from effortbook.sources.tables import read_table
from effortbook.streaming.bookings import (
    DailyFundingHours,
    IssueTimeTotals,
    TimeEntries,
    UnitMonthEffort,
)
from effortbook.streaming.corrections import KpiCorrections, StatusBoard
from effortbook.streaming.wrapups import MissingWrapups
from effortbook.workspace import make_unique_checkpoint_path


def _read_input_stream(
    spark: SparkSession, source: str, table: str, output: str | None, batches: int
) -> DataFrame:
    return (follow_table if output else replay_table)(spark, source, table, batches)


def stream_time_entries(
    spark: SparkSession, source: str, output: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Extract deduplicated time entries from incoming notes into an append-only table."""
    job = TimeEntries(spark, output or make_unique_checkpoint_path(spark))
    return job.catch_up(_read_input_stream(spark, source, "notes", output, batches))


def stream_issue_time_totals(
    spark: SparkSession, source: str, output: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Maintain net time per issue, handling out-of-order entries and resets."""
    job = IssueTimeTotals(spark, output or make_unique_checkpoint_path(spark))
    return job.catch_up(_read_input_stream(spark, source, "notes", output, batches))


def stream_unit_month_effort(
    spark: SparkSession, source: str, output: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Maintain work days per unit and month, retracting time when a reset arrives."""
    job = UnitMonthEffort(
        spark,
        output or make_unique_checkpoint_path(spark),
        read_table(spark, source, "issues"),
    )
    return job.catch_up(_read_input_stream(spark, source, "notes", output, batches))


def stream_daily_funding_hours(
    spark: SparkSession, source: str, output: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Maintain hours per person, day and funding source as time is booked."""
    job = DailyFundingHours(
        spark,
        output or make_unique_checkpoint_path(spark),
        read_table(spark, source, "issues"),
    )
    return job.catch_up(_read_input_stream(spark, source, "notes", output, batches))


def stream_missing_wrapups(
    spark: SparkSession, source: str, output: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Emit a reminder when time saved is not reported within 30 days of an issue being closed."""
    job = MissingWrapups(spark, output or make_unique_checkpoint_path(spark))
    return job.catch_up(_read_input_stream(spark, source, "notes", output, batches))


def stream_kpi_corrections(
    spark: SparkSession, source: str, output: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Maintain KPI totals as their source notes are inserted, updated and deleted."""
    job = KpiCorrections(spark, output or make_unique_checkpoint_path(spark))
    job.load(read_table(spark, source, "notes"))
    return job.catch_up(
        _read_input_stream(spark, source, "note_updates", output, batches)
    )


def stream_status_board(
    spark: SparkSession, source: str, output: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Maintain a summary of open projects per unit and status from the issue change feed."""
    job = StatusBoard(spark, output or make_unique_checkpoint_path(spark))
    job.load(read_table(spark, source, "issues"))
    return job.catch_up(
        _read_input_stream(spark, source, "issue_updates", output, batches)
    )
