"""Backlog metrics: open periods, stale projects and assignee workload."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from effortbook.conventions import HOUR, LOCAL_ZONE, WORK_DAY
from effortbook.functions.sql import exprs, literal
from effortbook.functions.times import local_month, seconds_between
from effortbook.operators.joins import lookup, union_by_name
from effortbook.operators.notes import NOTE_ORDER, deduplicate_notes, parse_notes
from effortbook.operators.ordered import OrderedGroups, fill_months
from effortbook.operators.projects import infer_duration, build_project_headers
from effortbook.schemas import ISSUE_KEY


def open_periods(issues: DataFrame, notes: DataFrame) -> DataFrame:
    """Derive each issue's open periods from its creation time and its close and reopen notes.

    Notes that predate the issue or do not change its state are ignored.
    """
    transitions = parse_notes(notes).where("is_closed OR is_reopened")
    transitions = lookup(
        deduplicate_notes(transitions, *ISSUE_KEY, *NOTE_ORDER, "is_reopened AS opens"),
        issues.selectExpr(*ISSUE_KEY, "created_at AS issue_created_at"),
        ISSUE_KEY,
    )
    events = union_by_name(
        issues.selectExpr(*ISSUE_KEY, "created_at", "true AS opens"),
        transitions.where("created_at >= issue_created_at").drop("issue_created_at"),
    )
    return (
        OrderedGroups.of(events, ISSUE_KEY, NOTE_ORDER)
        .scan(previous={"was_open": "opens"})
        .where("opens IS DISTINCT FROM was_open")
        .scan(
            totals={"openings": "IF(opens, 1, 0)"},
            following={"closed_at": "created_at"},
        )
        .where("opens")
        .rows.selectExpr(
            *ISSUE_KEY,
            "CAST(openings AS INT) AS period_no",
            "created_at AS opened_at",
            "closed_at",
            f"CAST({seconds_between('created_at', 'closed_at')} AS DOUBLE) / {24 * HOUR} AS days_open",
        )
    )


def monthly_backlog(periods: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Count the `open_periods` that started, ended and were still open at month end, per tracker and month."""
    monthly_counts = (
        periods.selectExpr(
            "project_id", "stack(2, opened_at, true, closed_at, false) AS (time, opens)"
        )
        .where("time IS NOT NULL")
        .groupBy(*exprs("project_id", f"{local_month('time', zone)} AS month"))
        .agg(*exprs("count_if(opens) AS opened", "count_if(NOT opens) AS closed"))
    )
    return fill_months(monthly_counts, ["project_id"], ["opened", "closed"]).selectExpr(
        "*",
        "sum(opened - closed) OVER (PARTITION BY project_id ORDER BY month) AS open_at_end",
    )


def status_durations(history: DataFrame, until: datetime) -> DataFrame:
    """Aggregate open project counts and time in status per unit and status, up to `until` (UTC).

    `history` comes from `build_issue_history`, so time before an issue's first known version is not
    counted. All periods that a project spent in the same status are summed.
    """
    cutoff = literal(until)
    days_expr = f"CAST(sum({seconds_between('valid_from', f'least(valid_to, {cutoff})')}) AS DOUBLE) / {24 * HOUR} AS days"
    agg_exprs = exprs(
        "count(*) AS project_count",
        "count_if(is_still_there) AS current_projects",
        "avg(days) AS mean_days",
        "max(days) AS longest_days",
    )
    return (
        history.where(f"state = 'opened' AND valid_from < {cutoff}")
        .groupBy("unit", "status", *ISSUE_KEY)
        .agg(
            *exprs(
                days_expr,
                f"bool_or(valid_to IS NULL OR valid_to > {cutoff}) AS is_still_there",
            )
        )
        .groupBy("unit", "status")
        .agg(*agg_exprs)
    )


def stale_projects(
    issues: DataFrame, notes: DataFrame, as_of: date, idle_days: int = 90
) -> DataFrame:
    """Return open projects that have been inactive for more than `idle_days` days before `as_of` (UTC)."""
    as_of_sql = literal(as_of)
    last_note = (
        parse_notes(notes)
        .where(f"created_at < CAST({as_of_sql} AS TIMESTAMP_NTZ) AND is_activity")
        .groupBy(*ISSUE_KEY)
        .agg(expr("max(created_at) AS last_note_at"))
    )
    last_activity = "greatest(created_at, last_note_at)"
    return (
        build_project_headers(issues, keep=["created_at", "due_date"])
        .where("state = 'opened'")
        .join(last_note, ISSUE_KEY, "left")
        .selectExpr(
            *ISSUE_KEY,
            "status",
            "assignee",
            f"{last_activity} AS last_activity",
            f"datediff({as_of_sql}, CAST({last_activity} AS DATE)) AS idle_days",
            f"coalesce(due_date < {as_of_sql}, false) AS overdue",
        )
        .where(f"idle_days > {idle_days:d}")
    )


def assignee_workload(issues: DataFrame, as_of: date) -> DataFrame:
    """Summarize open projects per tracker and assignee, splitting remaining work evenly on shared projects."""
    usernames = "array_distinct(array_compact(assignees.username))"
    open_projects = infer_duration(
        build_project_headers(issues, keep=["assignees", "due_date"]).where(
            "state = 'opened'"
        )
    )
    assignments = open_projects.selectExpr(
        "project_id",
        "due_date",
        f"IF(size({usernames}) > 0, {usernames}, array('(unassigned)')) AS owners",
        "greatest(coalesce(duration_inferred_s, 0) - coalesce(timespent_s, 0), 0) AS remaining_s",
    ).selectExpr("*", "explode_outer(owners) AS username")
    return assignments.groupBy("project_id", "username").agg(
        *exprs(
            "count(*) AS open_projects",
            "count_if(size(owners) > 1) AS shared_projects",
            f"count_if(due_date < {literal(as_of)}) AS overdue_projects",
            f"sum(remaining_s / size(owners)) / {WORK_DAY} AS remaining_d",
        )
    )
