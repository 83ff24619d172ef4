"""Find and explain discrepancies between data products, or between ways of parsing the same notes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from effortbook.conventions import LOCAL_ZONE
from effortbook.functions.commands import KPI_COMMANDS
from effortbook.functions.sql import exact_sum, exprs, try_to_long, total, wide_sum
from effortbook.functions.text import ascii_lower
from effortbook.functions.times import local_month, year_month
from effortbook.operators.commands import extract_commands, extract_kpis, parse_commands
from effortbook.operators.joins import salted_issue_join
from effortbook.operators.notes import (
    extract_time_entries,
    local_entry_month,
    parse_notes,
)
from effortbook.operators.resets import NOTE_POSITION, get_time_entries, drop_reset_time
from effortbook.operators.timesheets import BOOKING_DAY
from effortbook.schemas import ISSUE_KEY


def time_total_reconciliation(issues: DataFrame, notes: DataFrame) -> DataFrame:
    """Find issues whose tracker total is missing or differs from their non-voided entries, and orphaned entries."""
    entry_totals = (
        drop_reset_time(notes)
        .groupBy(*ISSUE_KEY)
        .agg(expr(f"{exact_sum('seconds')} AS booked_s"))
    )
    tracker_totals = issues.selectExpr(
        *ISSUE_KEY, "true AS issue_exists", "time_stats.total_time_spent AS tracker_s"
    )
    finding_expr = """CASE WHEN issue_exists IS NULL THEN 'no_issue' WHEN tracker_s IS NULL THEN 'no_total'
        WHEN tracker_s != entries_s THEN 'differs' END AS finding"""
    return (
        tracker_totals.join(entry_totals, ISSUE_KEY, "full")
        .selectExpr("*", "coalesce(booked_s, 0) AS entries_s")
        .selectExpr(
            *ISSUE_KEY,
            finding_expr,
            "tracker_s",
            "entries_s",
            "try_subtract(tracker_s, entries_s) AS difference_s",
        )
        .where("finding IS NOT NULL")
    )


def kpi_reconciliation(issues: DataFrame, notes: DataFrame) -> DataFrame:
    """Return KPI totals that differ between the project model and the ledger, broken down by cause.

    The model counts every line. The ledger skips descriptions and uses only the last line per KPI in each note.
    """
    last_line_expr = "max_by(coalesce(kpi_value, 0), line_no) AS last_line"
    totals_per_text = (
        extract_kpis(issues, notes)
        .groupBy(*ISSUE_KEY, "kpi_name", "note_id")
        .agg(*exprs(f"{wide_sum('kpi_value')} AS all_lines", last_line_expr))
    )
    agg_exprs = exprs(
        f"{exact_sum('all_lines')} AS model_total",
        f"{total('last_line', 'note_id IS NOT NULL')} AS ledger_total",
        f"{total('all_lines', 'note_id IS NULL')} AS from_description",
        f"{total('all_lines - last_line', 'note_id IS NOT NULL')} AS overridden",
    )
    return (
        totals_per_text.groupBy(*ISSUE_KEY, "kpi_name")
        .agg(*agg_exprs)
        .where("model_total != ledger_total")
    )


def kpis_ignoring_case(issues: DataFrame, notes: DataFrame) -> DataFrame:
    """Compare each tracker's KPI totals under the default case-sensitive parsing and case-insensitive parsing."""
    line_variants = (
        extract_commands(issues, notes, KPI_COMMANDS, ignore_case=True)
        .selectExpr("project_id", "line", "explode(array(true, false)) AS is_strict")
        .selectExpr(
            "project_id",
            "is_strict",
            f"IF(is_strict, line, {ascii_lower('line')}) AS line",
        )
    )
    agg_exprs = exprs(
        "count(number_value) FILTER (WHERE is_strict) AS strict_lines",
        "count(number_value) FILTER (WHERE NOT is_strict) AS lenient_lines",
        f"{total('number_value', 'is_strict')} AS strict_total",
        f"{total('number_value', 'NOT is_strict')} AS lenient_total",
    )
    return (
        parse_commands(line_variants, KPI_COMMANDS)
        .groupBy(*exprs("project_id", "name AS kpi_name"))
        .agg(*agg_exprs)
    )


def timesheet_reconciliation(
    issues: DataFrame, notes: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Find monthly author totals where timesheets and the project model differ due to resets or the time zone."""
    postings_expr = f"""stack(2,
        trunc({BOOKING_DAY}, 'MM'), seconds, 0L, IF(voided, seconds, 0),
        {local_entry_month(zone)}, 0L, IF(voided, 0, seconds), 0L
    ) AS (month, timesheet_s, model_s, voided_s)"""
    measures = ["timesheet_s", "model_s", "voided_s"]
    return (
        get_time_entries(issues.select(*ISSUE_KEY), notes, zone)
        .where("author IS NOT NULL AND seconds IS NOT NULL")
        .selectExpr("author", postings_expr)
        .groupBy("author", "month")
        .agg(*exprs(*(f"{wide_sum(name)} AS {name}" for name in measures)))
        .where("timesheet_s != model_s")
        .selectExpr(
            "author",
            f"{year_month('month')} AS yearmonth",
            *(f"{try_to_long(name)} AS {name}" for name in measures),
            f"{try_to_long('model_s - timesheet_s + voided_s')} AS shifted_s",
        )
    )


def month_close_restatement(
    issues: DataFrame, notes: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return each tracker's monthly time as of month-end close, with subsequent adjustments.

    Books close at month end, so only an issue's last reset in each month matters. This keeps the
    array of resets joined to each entry small, however often the issue was reset.
    """
    monthly_resets = (
        parse_notes(notes)
        .where("is_reset")
        .groupBy(*exprs(*ISSUE_KEY, f"{local_month('created_at', zone)} AS month"))
        .agg(expr(f"max({NOTE_POSITION}) AS place"))
        .groupBy(*ISSUE_KEY)
        .agg(expr("collect_list(struct(month, place)) AS resets"))
    )
    issues_with_resets = issues.select(*ISSUE_KEY).join(
        monthly_resets, ISSUE_KEY, "left"
    )
    valid_entries = extract_time_entries(notes, zone).where("seconds IS NOT NULL")
    entries = salted_issue_join(valid_entries, issues_with_resets, notes).selectExpr(
        "project_id",
        "seconds",
        f"{local_entry_month(zone)} AS month",
        f"{local_month('created_at', zone)} AS written_in",
        f"array_min(filter(resets, reset -> reset.place > {NOTE_POSITION}).month) AS voided_in",
    )
    agg_exprs = exprs(
        f"{total('seconds', 'written_in <= month AND (voided_in IS NULL OR voided_in > month)')} AS at_close_s",
        f"{total('seconds', 'written_in <= month AND voided_in > month')} AS voided_later_s",
        f"{total('seconds', 'written_in > month AND voided_in IS NULL')} AS added_later_s",
        f"{total('seconds', 'voided_in IS NULL')} AS current_s",
    )
    return entries.groupBy("project_id", "month").agg(*agg_exprs)
