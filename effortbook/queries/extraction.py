"""Queries that extract structured data from the text of notes and descriptions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from effortbook.conventions import HOUR
from effortbook.functions.commands import Command
from effortbook.operators import commands, durations, notes, resets
from effortbook.plans.products import publish_rejects
from effortbook.queries import defaults
from effortbook.schemas import ISSUE_KEY
from effortbook.sources.tables import read_table, read_tracker_data
from effortbook.workspace import make_unique_checkpoint_path


def sequence_notes(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate each issue's notes and sequence them chronologically."""
    return notes.sequence_notes(read_table(spark, source, "notes"))


def time_entries(spark: SparkSession, source: str) -> DataFrame:
    """Extract all time entries from notes, as signed seconds with their effective timestamps."""
    return notes.extract_time_entries(read_table(spark, source, "notes"))


def timespent_table(spark: SparkSession, source: str) -> DataFrame:
    """Return the time entries that remain after applying resets, with the person and month of each."""
    return resets.timespent_table(*read_tracker_data(spark, source)).drop("created_at")


def activity_notes(spark: SparkSession, source: str) -> DataFrame:
    """Return the notes that count as work activity, each with its reporting year."""
    return notes.filter_activity_notes(read_table(spark, source, "notes"))


def normalize_durations(spark: SparkSession, source: str) -> DataFrame:
    """Return each manually entered time-saved duration with its parsed value in seconds."""
    return durations.summarize_duration_formats(read_table(spark, source, "notes"))


def format_durations(spark: SparkSession, source: str) -> DataFrame:
    """Format each project's estimate and time spent (exact and to the nearest hour) in working-time units."""
    formatted = durations.format_durations(
        read_table(spark, source, "issues"), "time_stats.time_estimate", "estimate_text"
    )
    formatted = durations.format_durations(
        formatted, "time_stats.total_time_spent", "spent_text"
    )
    formatted = durations.format_durations(
        formatted, "time_stats.total_time_spent", "spent_rounded_text", rounding=HOUR
    )
    return formatted.selectExpr(
        *ISSUE_KEY, "estimate_text", "spent_text", "spent_rounded_text"
    )


def kpi_table(spark: SparkSession, source: str, ignore_case: bool = False) -> DataFrame:
    """Extract every line that reports a key performance indicator (KPI)."""
    return commands.extract_kpis(
        *read_tracker_data(spark, source), ignore_case=ignore_case
    )


def metadata_table(spark: SparkSession, source: str) -> DataFrame:
    """Extract each project's contacts, supervisors and summaries."""
    return commands.extract_metadata(*read_tracker_data(spark, source))


def custom_commands(
    spark: SparkSession,
    source: str,
    definitions: Sequence[Command] = defaults.TEAM_COMMANDS,
) -> DataFrame:
    """Extract the values of a team's custom commands."""
    extracted = commands.extract_commands(
        *read_tracker_data(spark, source), definitions
    )
    return extracted.selectExpr(
        *ISSUE_KEY,
        "note_id",
        "line_no",
        "name",
        "item_no",
        "number_value",
        "text_value"
    )


def note_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Return the notes that report KPIs, with one column per KPI."""
    return commands.note_kpis(*read_tracker_data(spark, source))


def find_rejects(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Quarantine every invalid value with its source location so that staff can correct it."""
    return publish_rejects(
        *read_tracker_data(spark, source), output or make_unique_checkpoint_path(spark)
    )
