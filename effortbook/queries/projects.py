"""Queries for the project model and its component tables."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from effortbook.conventions import LOCAL_ZONE
from effortbook.functions.commands import KPI_NAMES, Command, Kpis
from effortbook.functions.sql import identifier
from effortbook.operators import labels, projects
from effortbook.operators import notes as note_steps
from effortbook.operators.commands import issue_kpis, issue_metadata
from effortbook.operators.snapshot import (
    explode_all_lists,
    nest_projects,
    summarize_snapshot,
)
from effortbook.plans.gate import publish_clean_trackers
from effortbook.plans.products import (
    materialize_parsed_notes,
    publish_project_model,
    publish_projects_json,
    publish_snapshot,
)
from effortbook.queries import defaults
from effortbook.schemas import ISSUE_KEY
from effortbook.sources.snapshots import read_snapshot
from effortbook.sources.tables import publish_table, read_table, read_tracker_data
from effortbook.workspace import make_unique_checkpoint_path


def classify_labels(spark: SparkSession, source: str) -> DataFrame:
    """Classify each label as unit, size, funding, status, task, importance or other."""
    return labels.classify_labels(read_table(spark, source, "issues"))


def tasks_table(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per project and task."""
    return labels.tasks_table(
        labels.with_label_lists(read_table(spark, source, "issues"))
    )


def labels_table(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per project and free-form label."""
    return labels.labels_table(
        labels.with_label_lists(read_table(spark, source, "issues"))
    )


def project_dimensions(spark: SparkSession, source: str) -> DataFrame:
    """Return the base project table: header fields, label dimensions and local timestamps."""
    return projects.project_dimensions(read_table(spark, source, "issues"))


def inferred_duration(spark: SparkSession, source: str) -> DataFrame:
    """Infer each project's effort from its size, estimate and time spent."""
    inferred = projects.infer_duration(project_dimensions(spark, source))
    return inferred.selectExpr(
        *ISSUE_KEY, "size", "size_d", "duration_inferred_s", "duration_inferred_d"
    )


def activity_year(spark: SparkSession, source: str) -> DataFrame:
    """Return the year in which each project's activity is centered."""
    return note_steps.compute_activity_year(*read_tracker_data(spark, source))


def kpi_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return each project's KPI totals and its ratio of time saved to time spent."""
    issues, notes = read_tracker_data(spark, source)
    enriched_projects = projects.enrich_projects(
        projects.build_project_headers(issues), kpis=issue_kpis(issues, notes)
    )
    return enriched_projects.selectExpr(*ISSUE_KEY, *KPI_NAMES, "timesaved_multiplier")


def metadata_wide(spark: SparkSession, source: str) -> DataFrame:
    """Return each project's contacts, supervisors and summaries, concatenated into one string column each."""
    issues, notes = read_tracker_data(spark, source)
    return issues.select(*ISSUE_KEY).join(
        issue_metadata(issues, notes), ISSUE_KEY, "left"
    )


def label_flags(
    spark: SparkSession, source: str, columns: Mapping[str, str] = defaults.LABEL_FLAGS
) -> DataFrame:
    """Pivot the selected free-form labels into flag columns."""
    flagged = labels.pivot_labels(
        labels.with_label_lists(read_table(spark, source, "issues")), columns
    )
    return flagged.selectExpr(*ISSUE_KEY, "state", *map(identifier, columns.values()))


def task_flags(
    spark: SparkSession, source: str, columns: Mapping[str, str] = defaults.TASK_FLAGS
) -> DataFrame:
    """Pivot the selected tasks into flag columns, and concatenate all of a project's tasks into one string."""
    flagged = labels.pivot_tasks(
        labels.with_label_lists(read_table(spark, source, "issues")), columns
    )
    return labels.with_task_summary(flagged).selectExpr(
        *ISSUE_KEY, *map(identifier, columns.values()), "task"
    )


def project_snapshot(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    strict: bool = False,
    tracker: str | None = None,
    zone: str = LOCAL_ZONE,
    own_kpis: Sequence[Command] = (),
    ignore_case: bool = False,
) -> DataFrame:
    """Write every issue as a nested project record, then read the snapshot back and summarize it.

    Downstream analysis can read the snapshot instead of parsing the text again.
    """
    issues, notes = read_tracker_data(spark, source, tracker)
    kpis = Kpis.with_own(own_kpis, ignore_case)
    return summarize_snapshot(
        publish_snapshot(
            issues,
            notes,
            output or make_unique_checkpoint_path(spark),
            zone,
            strict,
            kpis,
        )
    )


def project_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    without: Collection[str] = (),
    flags: bool = False,
    tracker: str | None = None,
    zone: str = LOCAL_ZONE,
    tables_only: bool = False,
    strict: bool = False,
    own_kpis: Sequence[Command] = (),
    ignore_case: bool = False,
) -> DataFrame:
    """Write the snapshot, publish the six analysis tables derived from it, and return the wide table.

    `without` excludes metadata, labels, kpis or tasks from the wide table, and `flags` adds a column
    for every free-form label and task. `tables_only` reuses the existing snapshot in `output`.
    """
    output = output or make_unique_checkpoint_path(spark)
    kpis = Kpis.with_own(own_kpis, ignore_case)
    if not tables_only:
        publish_snapshot(
            *read_tracker_data(spark, source, tracker), output, zone, strict, kpis
        )
    return publish_project_model(
        read_snapshot(spark, f"{output}/snapshot"), output, without, flags, kpis
    ).projects


def project_table_all_flags(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tracker: str | None = None,
) -> DataFrame:
    """Publish the wide project table with a flag column for every free-form label and task in the data."""
    issues, notes = read_tracker_data(spark, source, tracker)
    flagged = labels.with_all_flags(
        projects.build_project_table(issues, notes), labels.with_label_lists(issues)
    )
    return publish_table(
        projects.drop_label_lists(flagged),
        f"{output or make_unique_checkpoint_path(spark)}/flagged_projects",
    )


def project_json_exchange(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tracker: str | None = None,
) -> DataFrame:
    """Export the nested projects as JSON, read them back and explode their array columns."""
    issues, notes = read_tracker_data(spark, source, tracker)
    return explode_all_lists(
        publish_projects_json(
            nest_projects(issues, materialize_parsed_notes(notes)),
            output or make_unique_checkpoint_path(spark),
        )
    )


def strict_tracker_gate(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish projects from trackers with no invalid values, and return validation results for every tracker."""
    trackers = read_table(spark, source, "trackers")
    return publish_clean_trackers(
        trackers,
        *read_tracker_data(spark, source),
        output or make_unique_checkpoint_path(spark),
    )
