"""Effort by funding source, both current and as of booking time."""

from pyspark.sql import DataFrame

from effortbook.conventions import HOUR, LOCAL_ZONE, WORK_DAY
from effortbook.functions.sql import exact_sum, exprs, to_wide_decimal
from effortbook.functions.times import year_month
from effortbook.operators.notes import local_entry_month
from effortbook.operators.ordered import as_of_join
from effortbook.operators.projects import build_project_headers
from effortbook.operators.resets import (
    get_effective_time_entries,
    aggregate_yearly_time,
)
from effortbook.schemas import ISSUE_KEY
from effortbook.workspace import materialize


def funding_mix(
    issues: DataFrame, notes: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return work days per top-level unit, year and funding source, with their share of the unit's yearly total."""
    project_funding = build_project_headers(issues).selectExpr(
        *ISSUE_KEY,
        "coalesce(unit1, 'Unknown') AS unit1",
        "coalesce(funding, 'Unknown') AS funding",
    )
    return (
        aggregate_yearly_time(project_funding, notes, zone)
        .groupBy("unit1", "year", "funding")
        .agg(*exprs(f"{exact_sum('seconds')} AS seconds", "count(*) AS project_count"))
        .selectExpr(
            "unit1",
            "year",
            "funding",
            f"seconds / {WORK_DAY} AS days",
            "project_count",
            f"try_divide(100D * seconds, sum({to_wide_decimal('seconds')}) OVER (PARTITION BY unit1, year)) AS share_pct",
        )
    )


def funding_as_booked(
    history: DataFrame, notes: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Aggregate hours by month, funding source at booking time and current funding source.

    `history` comes from `build_issue_history`. Issues whose last period has ended were deleted and are
    excluded. Entries that predate an issue's history are assigned to its first period. Most projects never
    change funding, so their entries are aggregated up front and only the rest are matched in the as-of join.
    """
    periods = materialize(
        history.selectExpr(*ISSUE_KEY, "valid_from", "valid_to", "funding")
    )
    funding_aggs = exprs(
        "min(valid_from) AS known_from",
        "max(funding) FILTER (WHERE valid_to IS NULL) AS funding_now",
        "min(funding) != max(funding) AS has_changed",
    )
    current_issues = (
        periods.groupBy(*ISSUE_KEY).agg(*funding_aggs).where("funding_now IS NOT NULL")
    )
    group_exprs = exprs(
        *(f"IF(has_changed, {name}, NULL) AS {name}" for name in ISSUE_KEY),
        "IF(has_changed, greatest(created_at, known_from), NULL) AS as_of",
        f"{local_entry_month(zone)} AS month",
        "funding_now",
    )
    entry_aggs = exprs("count(*) AS entries", f"{exact_sum('seconds')} AS seconds")
    entry_totals = (
        get_effective_time_entries(current_issues, notes, zone)
        .groupBy(*group_exprs)
        .agg(*entry_aggs)
    )
    funding_history = periods.selectExpr(
        *ISSUE_KEY, "valid_from AS as_of", "funding AS funding_then"
    )
    return (
        as_of_join(entry_totals, funding_history, ISSUE_KEY, "as_of", "funding_then")
        .groupBy(
            *exprs(
                "month",
                "coalesce(funding_then, funding_now) AS funding_then",
                "funding_now",
            )
        )
        .agg(
            *exprs(
                "sum(entries) AS entries", f"{exact_sum('seconds')} / {HOUR} AS hours"
            )
        )
        .selectExpr(f"{year_month('month')} AS yearmonth", "* EXCEPT (month)")
    )
