"""Merge change feeds into stored issues and notes, and build issue history.

The version with the latest `updated_at` is kept, with ties broken by the highest `event_id`. Stored rows
have a null `event_id`, and stored notes also have a null `updated_at`. Nulls sort first, so feed events
take precedence in those comparisons. Duplicate and out-of-order events do not affect the result.
"""

from pyspark.sql import DataFrame

from effortbook.operators.joins import (
    anti_join,
    build_key_set,
    get_latest_records,
    semi_join,
    union_by_name,
)
from effortbook.operators.labels import LEDGER_FUNDING, LEDGER_STATUS, LEDGER_UNIT
from effortbook.operators.ordered import OrderedGroups
from effortbook.schemas import ISSUE_KEY, ISSUES, NOTES

VERSION_ORDER = ["updated_at", "event_id"]

# A change in any of these columns starts a new history period.
TRACKED_COLUMNS = ["state", "unit", "funding", "status"]


def with_version_columns(df: DataFrame) -> DataFrame:
    """Add default change feed columns to stored issues or notes."""
    missing_col_exprs = (
        []
        if "updated_at" in df.columns
        else ["CAST(NULL AS TIMESTAMP_NTZ) AS updated_at"]
    )
    return df.selectExpr(
        "*",
        *missing_col_exprs,
        "CAST(NULL AS BIGINT) AS event_id",
        "false AS is_deleted",
    )


def apply_issue_updates(issues: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply upserts and deletes to `issues`, comparing versions only for keys present in `updates`."""
    changed_keys = build_key_set(updates, ISSUE_KEY)
    candidate_versions = union_by_name(
        with_version_columns(semi_join(issues, changed_keys)), updates
    )
    latest_versions = get_latest_records(
        candidate_versions, ISSUE_KEY, VERSION_ORDER
    ).where("NOT is_deleted")
    return union_by_name(anti_join(issues, changed_keys), latest_versions).selectExpr(
        *ISSUES.names
    )


def apply_note_updates(notes: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply upserts and deletes to `notes`. Like the stored table, the result may contain duplicates."""
    unchanged_notes = anti_join(notes, build_key_set(updates, ["note_id"]))
    latest_versions = get_latest_records(updates, ["note_id"], VERSION_ORDER).where(
        "NOT is_deleted"
    )
    return union_by_name(unchanged_notes, latest_versions).selectExpr(*NOTES.names)


def flatten_issues(issues: DataFrame) -> DataFrame:
    """Flatten issues for tools that do not support struct columns."""
    return issues.selectExpr(
        "issue_id",
        *ISSUE_KEY,
        "title",
        "state",
        "created_at",
        "updated_at",
        "due_date",
        "time_stats.*",
        "assignees.username AS assignees",
        "labels",
        "description",
    )


def flatten_notes(notes: DataFrame) -> DataFrame:
    """Flatten notes for tools that do not support struct columns."""
    return notes.selectExpr(
        "note_id",
        *ISSUE_KEY,
        "created_at",
        "author.name AS author",
        "author.username",
        "body",
    )


def select_tracked_columns(versions: DataFrame) -> DataFrame:
    """Select the columns needed to build history from issue versions."""
    return versions.selectExpr(
        *ISSUE_KEY,
        *VERSION_ORDER,
        "is_deleted",
        "state",
        LEDGER_UNIT,
        LEDGER_FUNDING,
        LEDGER_STATUS,
    )


def build_issue_history(tracked_versions: DataFrame) -> DataFrame:
    """Build SCD Type 2 history of state, unit, funding and status from the output of `select_tracked_columns`.

    Deleting an issue closes its validity period, and restoring it opens a new one. `valid_to` is null
    for the current period.
    """
    versions = get_latest_records(
        tracked_versions, [*ISSUE_KEY, "updated_at"], ["event_id"]
    ).selectExpr(
        *ISSUE_KEY,
        "updated_at AS valid_from",
        f"struct(is_deleted, {', '.join(TRACKED_COLUMNS)}) AS version",
    )
    return (
        OrderedGroups.of(versions, ISSUE_KEY, ["valid_from"])
        .scan(previous={"version_before": "version"})
        .where("version IS DISTINCT FROM version_before")
        .scan(following={"valid_to": "valid_from"})
        .where("NOT version.is_deleted")
        .rows.selectExpr(
            *ISSUE_KEY,
            "valid_from",
            "valid_to",
            *(f"version.{name}" for name in TRACKED_COLUMNS),
        )
    )


def build_full_history(
    saved_versions: DataFrame, issues: DataFrame, updates: DataFrame
) -> DataFrame:
    """Build issue history from previously saved versions, the stored issues and their change feed.

    On equal timestamps, feed events take precedence over stored rows, and stored rows over saved versions.
    """
    historical_versions = saved_versions.selectExpr(
        "*", "false AS is_deleted", "array(0, version_id) AS event_id"
    )
    recent_versions = union_by_name(with_version_columns(issues), updates).selectExpr(
        "* EXCEPT (event_id)", "array(1, event_id) AS event_id"
    )
    return build_issue_history(
        select_tracked_columns(union_by_name(historical_versions, recent_versions))
    )
