"""The project table: one row per issue with its dimensions, effort, customers and results."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from effortbook.conventions import LOCAL_ZONE, SIZE_SECONDS, WORK_DAY
from effortbook.functions.sql import decode
from effortbook.functions.times import to_local
from effortbook.operators.commands import issue_kpis, issue_metadata
from effortbook.operators.labels import LABEL_LISTS, with_task_summary, with_label_lists
from effortbook.operators.notes import compute_activity_year
from effortbook.schemas import ISSUE_KEY

DIMENSIONS = ("unit", "funding", "size", "status", "imp")


def build_issue_headers(issues: DataFrame) -> DataFrame:
    """Add a comma-separated `assignee` column and the tracker's time stats as top-level columns."""
    return issues.selectExpr(
        "*",
        "coalesce(array_join(assignees.username, ','), '') AS assignee",
        "time_stats.time_estimate",
        "time_stats.total_time_spent",
    )


def build_project_headers(
    issues: DataFrame, zone: str = LOCAL_ZONE, keep: Sequence[str] = ()
) -> DataFrame:
    """Derive project attributes from issues alone: dimensions, local timestamps and label lists.

    `unit1` is the top level of the unit hierarchy. Due dates are interpreted as midnight UTC. `keep`
    lists additional issue columns to pass through unchanged.
    """
    labeled_issues = with_label_lists(build_issue_headers(issues))
    dimension_exprs = (
        f"nullif(array_join({LABEL_LISTS[kind]}, '+'), '') AS {kind}"
        for kind in DIMENSIONS
    )
    return labeled_issues.selectExpr("*", *dimension_exprs).selectExpr(
        *ISSUE_KEY,
        "title",
        "state",
        "assignee",
        *DIMENSIONS,
        "substring_index(unit, ':', 1) AS unit1",
        f"{to_local('created_at', zone)} AS time_created",
        f"{to_local('updated_at', zone)} AS time_updated",
        f"{to_local('CAST(due_date AS TIMESTAMP_NTZ)', zone)} AS time_due",
        f"year({to_local('created_at', zone)}) AS year1",
        "time_estimate AS timeestimate_s",
        "total_time_spent AS timespent_s",
        *LABEL_LISTS.values(),
        *keep,
    )


def drop_label_lists(projects: DataFrame) -> DataFrame:
    """Drop the label list columns, leaving only scalar columns."""
    return projects.drop(*LABEL_LISTS.values())


def project_dimensions(issues: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return the scalar columns of `build_project_headers`."""
    return drop_label_lists(build_project_headers(issues, zone))


def infer_duration(
    projects: DataFrame, size_seconds: Mapping[str, int] = SIZE_SECONDS
) -> DataFrame:
    """Add the nominal work days of the size class and the project's inferred duration.

    A positive estimate overrides the nominal size even when smaller, and time spent overrides either
    if larger. A missing size maps to 0; an unrecognized size maps to null and is ignored.
    """
    nominal_seconds = f"IF(size IS NULL, 0, {decode('size', size_seconds)})"
    inferred_seconds = f"greatest(IF(timeestimate_s > 0, timeestimate_s, {nominal_seconds}), timespent_s)"
    return projects.selectExpr(
        "*",
        f"{nominal_seconds} / {WORK_DAY} AS size_d",
        f"{inferred_seconds} AS duration_inferred_s",
        f"{inferred_seconds} / {WORK_DAY} AS duration_inferred_d",
    )


def with_saving_multiplier(projects: DataFrame) -> DataFrame:
    """Add `timesaved_s` and its ratio to the total time spent reported by the tracker."""
    return projects.selectExpr(
        "*",
        "timesaved AS timesaved_s",
        "try_divide(timesaved, timespent_s) AS timesaved_multiplier",
    )


def build_projects_with_activity_year(
    issues: DataFrame, notes: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Build the project headers and add each project's activity `year`."""
    headers = build_project_headers(issues, zone)
    columns = headers.columns
    columns.insert(columns.index("year1"), "year")
    return headers.join(
        compute_activity_year(issues, notes), ISSUE_KEY, "left"
    ).selectExpr(*columns)


def enrich_projects(
    projects: DataFrame,
    metadata: DataFrame | None = None,
    kpis: DataFrame | None = None,
    tasks: bool = False,
) -> DataFrame:
    """Add the inferred duration and, optionally, pivoted metadata, pivoted KPIs and the task summary."""
    enriched = infer_duration(projects)
    if metadata is not None:
        enriched = enriched.join(metadata, ISSUE_KEY, "left")
    if kpis is not None:
        enriched = with_saving_multiplier(enriched.join(kpis, ISSUE_KEY, "left"))
    return with_task_summary(enriched) if tasks else enriched


def build_project_table(
    issues: DataFrame, notes: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Build the wide project table, including label lists, directly from issues and notes."""
    projects = build_projects_with_activity_year(issues, notes, zone)
    return enrich_projects(
        projects, issue_metadata(issues, notes), issue_kpis(issues, notes), tasks=True
    )
