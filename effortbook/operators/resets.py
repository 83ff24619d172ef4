"""Resets: a `removed time spent` note voids all time that its issue had booked before it.

Only an issue's last reset matters, so resets are reduced to one row per issue and joined to the
entries. No issue's notes have to be sorted or brought together.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from effortbook.conventions import LOCAL_ZONE
from effortbook.functions.sql import exact_sum, struct
from effortbook.functions.times import year_month
from effortbook.operators.joins import salted_issue_join
from effortbook.operators.notes import (
    NOTE_ORDER,
    extract_time_entries,
    local_entry_month,
    local_entry_time,
    parse_notes,
)
from effortbook.schemas import ISSUE_KEY

NOTE_POSITION = struct(NOTE_ORDER)

# Requires the issue's `last_reset` column to be joined onto the note.
IS_VOIDED = f"coalesce({NOTE_POSITION} < last_reset, false)"


def get_last_resets(notes: DataFrame) -> DataFrame:
    """Return the sort key of the last reset note for each issue that has one."""
    resets = parse_notes(notes).where("is_reset")
    return resets.groupBy(*ISSUE_KEY).agg(expr(f"max({NOTE_POSITION}) AS last_reset"))


def with_last_reset(issues: DataFrame, notes: DataFrame) -> DataFrame:
    """Add `last_reset` (null if never reset) to any DataFrame with one row per issue."""
    return issues.join(get_last_resets(notes), ISSUE_KEY, "left")


def get_time_entries(
    issues: DataFrame, notes: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Join time entries to any DataFrame with one row per issue and add a `voided` flag."""
    entries = salted_issue_join(
        extract_time_entries(notes, zone), with_last_reset(issues, notes), notes
    )
    return entries.selectExpr("* EXCEPT (last_reset)", f"{IS_VOIDED} AS voided")


def get_effective_time_entries(
    issues: DataFrame, notes: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return the non-voided entries from `get_time_entries` that have a valid duration."""
    return (
        get_time_entries(issues, notes, zone)
        .where("NOT voided AND seconds IS NOT NULL")
        .drop("voided")
    )


def drop_reset_time(notes: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return non-voided time entries, including orphaned entries with no matching issue."""
    entries = salted_issue_join(
        extract_time_entries(notes, zone), get_last_resets(notes), notes, "left"
    )
    return entries.where(f"NOT {IS_VOIDED}").drop("last_reset")


def timespent_table(
    issues: DataFrame, notes: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return the non-voided entries of existing issues in local time, with `created_at` as a sort key."""
    return (
        get_time_entries(issues.select(*ISSUE_KEY), notes, zone)
        .where("NOT voided")
        .selectExpr(
            "note_id",
            *ISSUE_KEY,
            f"{local_entry_time(zone)} AS time_spentat",
            "author AS spender",
            f"{year_month(local_entry_month(zone))} AS yearmonth",
            "seconds AS timespent_s",
            "created_at",
        )
    )


def aggregate_yearly_time(
    issues: DataFrame, notes: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Sum `seconds` of valid, non-voided entries per issue and local `year`, and join the totals to `issues`."""
    yearly_totals = (
        drop_reset_time(notes, zone)
        .where("seconds IS NOT NULL")
        .groupBy(*ISSUE_KEY, expr(f"year({local_entry_month(zone)}) AS year"))
        .agg(expr(f"{exact_sum('seconds')} AS seconds"))
    )
    return issues.join(yearly_totals, ISSUE_KEY)


def with_net_time(issues: DataFrame, notes: DataFrame) -> DataFrame:
    """Add `net_s`, the total seconds of non-voided entries, to any DataFrame with one row per issue."""
    net_totals = (
        drop_reset_time(notes)
        .groupBy(*ISSUE_KEY)
        .agg(expr(f"{exact_sum('seconds')} AS net_s"))
    )
    return issues.join(net_totals, ISSUE_KEY, "left").withColumn(
        "net_s", expr("coalesce(net_s, 0)")
    )
