"""Management queries for funding, impact, demand and backlog."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from effortbook.analytics import backlog, demand, estimates, funding, impact
from effortbook.operators.joins import union_by_name
from effortbook.operators.ledger import build_ledger
from effortbook.operators.versions import (
    with_version_columns,
    apply_note_updates,
    build_full_history,
    build_issue_history,
    select_tracked_columns,
)
from effortbook.queries import defaults
from effortbook.sources.tables import read_optional_table, read_table, read_tracker_data


def _load_issue_history(spark: SparkSession, source: str) -> DataFrame:
    issues = read_table(spark, source, "issues")
    updates = read_table(spark, source, "issue_updates")
    return build_issue_history(
        select_tracked_columns(union_by_name(with_version_columns(issues), updates))
    )


def funding_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the funding breakdown of work per top-level unit and year."""
    return funding.funding_mix(*read_tracker_data(spark, source))


def funding_as_booked(spark: SparkSession, source: str) -> DataFrame:
    """Return hours by funding at booking time and current funding, to identify charges to reallocate."""
    notes = apply_note_updates(
        read_table(spark, source, "notes"), read_table(spark, source, "note_updates")
    )
    return funding.funding_as_booked(_load_issue_history(spark, source), notes)


def annual_impact(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate projects, effort and results per year and top-level unit, with subtotals."""
    return impact.annual_impact(
        impact.reported_projects(*read_tracker_data(spark, source))
    )


def top_savings_projects(
    spark: SparkSession, source: str, places: int = 10
) -> DataFrame:
    """Return the top projects by time saved for each top-level unit and year."""
    return impact.top_savings_projects(*read_tracker_data(spark, source), places)


def task_effort(spark: SparkSession, source: str) -> DataFrame:
    """Return the effort per task type and year."""
    return impact.task_effort(*read_tracker_data(spark, source))


def estimate_accuracy(spark: SparkSession, source: str) -> DataFrame:
    """Compare estimates with the final time spent, by size class and year."""
    return estimates.estimate_accuracy(read_table(spark, source, "issues"))


def estimate_overruns(spark: SparkSession, source: str) -> DataFrame:
    """Return the time entry at which each project first exceeded its estimate."""
    return estimates.estimate_overruns(*read_tracker_data(spark, source))


def estimate_revisions(spark: SparkSession, source: str) -> DataFrame:
    """Return each project's deviation from its initial estimate."""
    issues, notes = read_tracker_data(spark, source)
    return estimates.estimate_revisions(
        issues,
        union_by_name(notes, read_optional_table(spark, source, "estimate_notes")),
    )


def open_periods(spark: SparkSession, source: str) -> DataFrame:
    """Return the intervals in which each project was open, derived from its close and reopen events."""
    return backlog.open_periods(*read_tracker_data(spark, source))


def monthly_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Count the projects opened, closed and still open per tracker and month."""
    return backlog.monthly_backlog(open_periods(spark, source))


def status_durations(
    spark: SparkSession, source: str, until: datetime = defaults.HISTORY_END
) -> DataFrame:
    """Return the time open projects spend in each status, per unit, to identify bottlenecks."""
    issue_versions = read_optional_table(spark, source, "issue_versions")
    history = build_full_history(
        issue_versions,
        read_table(spark, source, "issues"),
        read_table(spark, source, "issue_updates"),
    )
    return backlog.status_durations(history, until)


def stale_projects(
    spark: SparkSession, source: str, as_of: date = defaults.AS_OF, idle_days: int = 90
) -> DataFrame:
    """Return open projects that have had no meaningful activity for `idle_days` days."""
    return backlog.stale_projects(*read_tracker_data(spark, source), as_of, idle_days)


def assignee_workload(
    spark: SparkSession, source: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Return open projects and remaining work per assignee, including unassigned work."""
    return backlog.assignee_workload(read_table(spark, source, "issues"), as_of)


def rolling_unit_effort(spark: SparkSession, source: str) -> DataFrame:
    """Return each unit's demand as a gap-filled monthly series with rolling twelve-month totals."""
    return demand.rolling_unit_effort(build_ledger(*read_tracker_data(spark, source)))


def unit_demand_forecast(
    spark: SparkSession,
    source: str,
    first_year: int = defaults.FIRST_YEAR,
    last_year: int = defaults.LAST_YEAR,
) -> DataFrame:
    """Forecast each unit's monthly work days for the year after `last_year`, for staffing plans."""
    return demand.unit_demand_forecast(
        build_ledger(*read_tracker_data(spark, source)), first_year, last_year
    )


def approx_active_staff(spark: SparkSession, source: str, days: int = 30) -> DataFrame:
    """Return daily approximate distinct counts of people and projects with time booked in a trailing window."""
    return demand.approx_active_staff(read_table(spark, source, "notes"), days)


def approx_booking_delays(spark: SparkSession, source: str) -> DataFrame:
    """Return approximate booking delays, to decide when a month can safely be closed."""
    return demand.approx_booking_delays(*read_tracker_data(spark, source))
