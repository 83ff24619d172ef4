"""Compare project estimates with actual time spent."""

from pyspark.sql import DataFrame

from effortbook.conventions import LOCAL_ZONE
from effortbook.functions.durations import parse_booked_seconds
from effortbook.functions.messages import is_estimate_change
from effortbook.functions.sql import exact_sum, exprs, try_to_long, to_wide_decimal
from effortbook.operators.notes import NOTE_ORDER, deduplicate_notes
from effortbook.operators.ordered import OrderedGroups
from effortbook.operators.projects import build_project_headers
from effortbook.operators.resets import NOTE_POSITION, get_effective_time_entries
from effortbook.schemas import ISSUE_KEY


def estimate_accuracy(issues: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Summarize closed projects' actual-to-estimated time ratio per size class and year, with exact quantiles.

    Quantiles are derived from ranks computed in parallel, so no single task holds an entire class.
    """
    group_cols = ["size", "year1"]
    closed_projects = (
        build_project_headers(issues, zone)
        .where("state = 'closed' AND timeestimate_s > 0 AND timespent_s > 0")
        .selectExpr(
            *ISSUE_KEY,
            "coalesce(size, 'none') AS size",
            "year1",
            "timeestimate_s",
            "timespent_s",
            "timespent_s / timeestimate_s AS ratio",
        )
    )
    by_ratio = OrderedGroups.of(closed_projects, group_cols, ["ratio", *ISSUE_KEY])
    ranked = by_ratio.scan(totals={"rank": "1"}, overall={"peers": "1"})
    return ranked.rows.groupBy(*group_cols).agg(
        *exprs(
            "count(*) AS project_count",
            "min(ratio) FILTER (WHERE 100 * rank >= 50 * peers) AS median_ratio",
            "min(ratio) FILTER (WHERE 100 * rank >= 90 * peers) AS p90_ratio",
            "100D * count_if(timespent_s > timeestimate_s) / count(*) AS over_pct",
            f"double(sum({to_wide_decimal('timespent_s')})) / sum({to_wide_decimal('timeestimate_s')}) AS total_ratio",
        )
    )


def estimate_overruns(
    issues: DataFrame, notes: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return the entry at which each project's running total first exceeded its estimate, and its final total."""
    estimates = issues.selectExpr(
        *ISSUE_KEY, "time_stats.time_estimate AS estimate_s"
    ).where("estimate_s > 0")
    effective_entries = get_effective_time_entries(estimates, notes, zone)
    entries = effective_entries.selectExpr(
        *ISSUE_KEY, "estimate_s", "note_id", "spent_at", "seconds"
    )
    entry_struct = f"struct(spent_at, note_id, {try_to_long('running_s')} AS running_s)"
    first_overrun_expr = (
        f"min({entry_struct}) FILTER (WHERE running_s > estimate_s) AS first_over"
    )
    return (
        OrderedGroups.of(entries, ISSUE_KEY, ["spent_at", "note_id"])
        .scan(totals={"running_s": to_wide_decimal("seconds")})
        .rows.groupBy(*ISSUE_KEY, "estimate_s")
        .agg(*exprs(first_overrun_expr, f"{exact_sum('seconds')} AS final_s"))
        .where("first_over IS NOT NULL")
        .selectExpr(
            *ISSUE_KEY,
            "estimate_s",
            "first_over.note_id",
            "first_over.spent_at",
            "first_over.running_s",
            "final_s",
        )
    )


def estimate_revisions(issues: DataFrame, notes: DataFrame) -> DataFrame:
    """Return each project's first and last estimate from its notes, and the ratio of time spent to the first.

    Staff revise estimates as work progresses, so the issue's current estimate overstates their accuracy.
    """
    estimate_changes = notes.where(is_estimate_change("body"))
    revision_summary = (
        deduplicate_notes(
            estimate_changes,
            *ISSUE_KEY,
            *NOTE_ORDER,
            f"{parse_booked_seconds('body')} AS estimate_s",
        )
        .where("estimate_s > 0")
        .groupBy(*ISSUE_KEY)
        .agg(
            *exprs(
                "count(*) AS estimates",
                f"min_by(estimate_s, {NOTE_POSITION}) AS first_estimate_s",
                f"max_by(estimate_s, {NOTE_POSITION}) AS last_estimate_s",
            )
        )
    )
    projects = issues.selectExpr(
        *ISSUE_KEY, "state", "time_stats.total_time_spent AS spent_s"
    )
    return projects.join(revision_summary, ISSUE_KEY).selectExpr(
        "*", "spent_s / first_estimate_s AS first_ratio"
    )
