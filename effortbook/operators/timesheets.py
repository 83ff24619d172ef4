"""Timesheets: each person's hours per day and funding source.

Timesheets reflect the time people logged rather than project totals: resets are ignored by default,
and an entry without an explicit date falls back to its UTC creation date.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from effortbook.conventions import BASE_FUNDING, HOUR, TIMESHEET_DAY_HOURS
from effortbook.functions.sql import exact_sum, exprs, is_one_of, literal
from effortbook.operators.joins import salted_issue_join
from effortbook.operators.labels import extract_timesheet_funding
from effortbook.operators.notes import (
    parse_entry_notes,
    extract_time_entries,
    prefilter_notes_for_period,
)
from effortbook.operators.resets import IS_VOIDED, with_last_reset

BOOKING_DAY = "coalesce(spent_on, CAST(created_at AS DATE))"

_IS_CHARGED = f"NOT {is_one_of('funding', BASE_FUNDING)}"


def filter_by_person_month(
    notes: DataFrame, year: int, month: int, author: str | None = None
) -> DataFrame:
    """Return the time entry notes booked to the given month, optionally filtered by `author`."""
    condition = f"trunc({BOOKING_DAY}, 'MM') = {literal(date(year, month, 1))}"
    if author is not None:
        condition = f"author = {literal(author)} AND {condition}"
    return parse_entry_notes(prefilter_notes_for_period(notes, year, month)).where(
        condition
    )


def daily_postings(entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select `author`, `day`, `funding` and `seconds` from entries with an author and a valid duration."""
    valid_entries = entries.where("author IS NOT NULL AND seconds IS NOT NULL")
    return valid_entries.selectExpr(
        *by, "author", f"{BOOKING_DAY} AS day", "funding", "seconds"
    )


def net_per_day(entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate `daily_postings` into net seconds and entry counts per author, day and funding source."""
    return (
        daily_postings(entries, by)
        .groupBy(*by, "author", "day", "funding")
        .agg(*exprs("count(*) AS entries", f"{exact_sum('seconds')} AS seconds"))
    )


def _aggregate_daily_funding(
    selected_notes: DataFrame,
    issues: DataFrame,
    all_notes: DataFrame,
    apply_resets: bool,
) -> DataFrame:
    """Apply `net_per_day` to the entries in `selected_notes`. Resets are looked up in `all_notes`."""
    entries = extract_time_entries(selected_notes)
    issue_funding = extract_timesheet_funding(issues)
    if apply_resets:
        return net_per_day(
            salted_issue_join(
                entries, with_last_reset(issue_funding, all_notes), all_notes
            ).where(f"NOT {IS_VOIDED}")
        )
    return net_per_day(salted_issue_join(entries, issue_funding, all_notes))


def daily_funding(
    issues: DataFrame, notes: DataFrame, apply_resets: bool = False
) -> DataFrame:
    """Apply `net_per_day` to the time entries of existing issues. All timesheets build on these totals."""
    return _aggregate_daily_funding(notes, issues, notes, apply_resets)


def daily_funding_hours(daily_totals: DataFrame) -> DataFrame:
    """Convert the output of `daily_funding` from seconds to hours."""
    return daily_totals.selectExpr(
        "author", "day", "funding", f"seconds / {HOUR} AS hours"
    )


def active_funding(daily_totals: DataFrame) -> DataFrame:
    """Return the funding sources on each person's monthly timesheet, with chargeable hours and days worked."""
    return (
        daily_totals.where(_IS_CHARGED)
        .groupBy(*exprs("author", "trunc(day, 'MM') AS month", "funding"))
        .agg(
            *exprs(
                f"{exact_sum('seconds')} / {HOUR} AS hours",
                "count_if(seconds > 0) AS days_worked",
            )
        )
        .where("days_worked > 0")
    )


def _with_shown_flag(daily_totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `month` and a `shown` flag for funding sources on that month's timesheet. Windows span at most 31 days."""
    max_daily_seconds = (
        f"max(seconds) OVER (PARTITION BY {', '.join([*by, 'author'])}, month, funding)"
    )
    daily_with_month = daily_totals.selectExpr("*", "trunc(day, 'MM') AS month")
    return daily_with_month.selectExpr(
        "*", f"{_IS_CHARGED} AND {max_daily_seconds} > 0 AS shown"
    )


def overbooked_days(
    daily_totals: DataFrame, day_hours: float = TIMESHEET_DAY_HOURS
) -> DataFrame:
    """Return the days on which a person's separately funded hours exceed `day_hours`."""
    day_seconds = round(day_hours * HOUR)
    return (
        _with_shown_flag(daily_totals)
        .where("shown")
        .groupBy("author", "day")
        .agg(
            *exprs(
                f"{exact_sum('seconds')} AS funded",
                "min(struct(-seconds, funding)).funding AS top_funding",
            )
        )
        .where(f"funded > {day_seconds}")
        .selectExpr(
            "author",
            "day",
            f"funded / {HOUR} AS funded_hours",
            f"({day_seconds} - funded) / {HOUR} AS base_hours",
            "top_funding",
        )
    )


def build_timesheet_grid(
    daily_totals: DataFrame,
    day_hours: float = TIMESHEET_DAY_HOURS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build a grid per person and month, with a daily row for each shown funding source and for `Base`.

    `Base` is `day_hours` minus the hours of the shown sources, and may be negative. Shown time is
    posted twice, to its source and against `Base`, so one pass produces both row types. Each person
    gets a complete timesheet for each combination of values in the `by` columns.
    """
    postings = (
        _with_shown_flag(daily_totals, by)
        .selectExpr(
            "*", "explode(IF(shown, array(false, true), array(true))) AS is_base"
        )
        .groupBy(
            *exprs(
                *by,
                "author",
                "month",
                "IF(is_base, 'Base', funding) AS funding",
                "is_base",
                "day",
            )
        )
        .agg(expr(f"{exact_sum('IF(shown, seconds, 0)')} AS seconds"))
    )
    monthly_postings = postings.groupBy(
        *by, "author", "month", "funding", "is_base"
    ).agg(expr("map_from_entries(collect_list(struct(day, seconds))) AS days_of_month"))
    funded_seconds = "coalesce(try_element_at(days_of_month, day), 0)"
    return (
        monthly_postings.selectExpr(
            "*", "explode(sequence(0, dayofmonth(last_day(month)) - 1)) AS days_on"
        )
        .selectExpr("*", "date_add(month, days_on) AS day")
        .selectExpr(
            *by,
            "author",
            "day",
            "funding",
            "is_base",
            f"IF(is_base, {round(day_hours * HOUR)} - {funded_seconds}, {funded_seconds}) / {HOUR} AS hours",
        )
    )


def build_timesheet(
    issues: DataFrame,
    notes: DataFrame,
    year: int,
    month: int,
    author: str | None = None,
    day_hours: float = TIMESHEET_DAY_HOURS,
    apply_resets: bool = False,
) -> DataFrame:
    """Build a month's timesheets for everyone who logged time, or only for `author` even if they logged none."""
    daily_totals = _aggregate_daily_funding(
        filter_by_person_month(notes, year, month, author), issues, notes, apply_resets
    )
    if author is not None:
        placeholder_df = issues.sparkSession.sql(
            "SELECT :name AS author, :day AS day, 0L AS seconds",
            args={"name": author, "day": date(year, month, 1)},
        )
        daily_totals = daily_totals.unionByName(
            placeholder_df, allowMissingColumns=True
        )
    return build_timesheet_grid(daily_totals, day_hours)


def build_tracker_timesheets(
    issues: DataFrame, notes: DataFrame, year: int
) -> DataFrame:
    """Build all monthly timesheets for `year`, independently for each tracker."""
    entries = extract_time_entries(prefilter_notes_for_period(notes, year)).where(
        f"year({BOOKING_DAY}) = {year:d}"
    )
    daily_totals = net_per_day(
        salted_issue_join(entries, extract_timesheet_funding(issues), notes),
        ["project_id"],
    )
    return build_timesheet_grid(daily_totals, by=["project_id"])
