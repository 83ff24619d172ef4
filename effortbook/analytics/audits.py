"""Audits for voided, duplicate and malformed time entries, and for tracking procedure violations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from effortbook.conventions import HOUR, STATUS_CANCELLED, STATUS_DONE
from effortbook.functions.commands import get_commands_by_name
from effortbook.functions.durations import typed_seconds
from effortbook.functions.sql import exprs, literal, total
from effortbook.functions.text import ascii_lower, matches
from effortbook.functions.times import seconds_between
from effortbook.operators.commands import extract_unfiltered_commands
from effortbook.operators.joins import (
    salted_issue_join,
    build_key_set,
    lookup,
    semi_join,
)
from effortbook.operators.notes import (
    NOTE_ORDER,
    parse_entry_and_reset_notes,
    parse_entry_notes,
    extract_time_entries,
    deduplicate_notes,
    parse_notes,
)
from effortbook.operators.ordered import OrderedGroups
from effortbook.operators.projects import build_project_headers
from effortbook.operators.resets import IS_VOIDED, NOTE_POSITION, get_last_resets
from effortbook.schemas import ISSUE_KEY
from effortbook.workspace import materialize, write_through


def reset_audit(notes: DataFrame) -> DataFrame:
    """Summarize each reset issue: reset count, time and author of the last reset, and voided and retained time."""
    last_resets = write_through(get_last_resets(notes))
    affected_notes = semi_join(notes, build_key_set(last_resets, ISSUE_KEY))
    events = deduplicate_notes(
        parse_entry_and_reset_notes(affected_notes),
        *ISSUE_KEY,
        *NOTE_ORDER,
        "author",
        "is_reset",
        "seconds",
    )
    is_voided_entry = f"NOT is_reset AND {IS_VOIDED}"
    return (
        salted_issue_join(events, last_resets, notes)
        .groupBy(*ISSUE_KEY)
        .agg(
            *exprs(
                "count_if(is_reset) AS resets",
                "max(last_reset.created_at) AS last_reset_at",
                "max(author) FILTER (WHERE note_id = last_reset.note_id) AS last_reset_by",
                f"count_if({is_voided_entry}) AS voided_entries",
                f"{total('seconds', is_voided_entry)} AS voided_s",
                f"{total('seconds', f'NOT {IS_VOIDED}')} AS kept_s",
            )
        )
    )


def double_bookings(notes: DataFrame, within_minutes: int = 10) -> DataFrame:
    """Find entries created within `within_minutes` after one with the same issue, author, duration and stated date."""
    duplicate_key = [*ISSUE_KEY, "author", "seconds", "spent_on"]
    entries = (
        extract_time_entries(notes)
        .where("author IS NOT NULL AND seconds IS NOT NULL")
        .drop("spent_at")
    )
    return (
        OrderedGroups.of(entries, duplicate_key, NOTE_ORDER)
        .scan(previous={"earlier": NOTE_POSITION})
        .rows.where(
            f"created_at <= earlier.created_at + INTERVAL {within_minutes:d} MINUTES"
        )
        .selectExpr(
            "note_id",
            "earlier.note_id AS earlier_note_id",
            *ISSUE_KEY,
            "author",
            "seconds",
            f"CAST({seconds_between('earlier.created_at', 'created_at')} * 1000 AS BIGINT) AS gap_ms",
        )
    )


def procedure_findings(issues: DataFrame, notes: DataFrame) -> DataFrame:
    """Return one row per project and violated tracking rule, with the project's assignee."""
    has_ended = (
        f"arrays_overlap(status_list, array('{STATUS_DONE}', '{STATUS_CANCELLED}'))"
    )
    rules = {
        "no_estimate": "coalesce(timeestimate_s, 0) <= 0",
        "no_contact": "has_contact IS NOT TRUE",
        "not_closed": f"{has_ended} AND state != 'closed'",
        "no_timesaved": f"array_contains(status_list, '{STATUS_DONE}') AND has_savings IS NOT TRUE",
    }
    for label_type in ("unit", "size", "funding", "status"):
        distinct_count = f"size(array_except({label_type}_list, array('')))"
        rules |= {
            f"no_{label_type}": f"{distinct_count} = 0",
            f"several_{label_type}": f"{distinct_count} > 1",
        }
    violations_sql = ", ".join(
        f"IF({condition}, '{finding}', NULL)" for finding, condition in rules.items()
    )
    command_flags = (
        extract_unfiltered_commands(
            issues, notes, get_commands_by_name("contact", "timesaved")
        )
        .groupBy(*ISSUE_KEY)
        .agg(
            *exprs(
                "bool_or(text_value != '') AS has_contact",
                "count(number_value) > 0 AS has_savings",
            )
        )
    )
    return (
        build_project_headers(issues)
        .join(command_flags, ISSUE_KEY, "left")
        .selectExpr(
            *ISSUE_KEY, f"explode(array({violations_sql})) AS finding", "assignee"
        )
        .where("finding IS NOT NULL")
    )


def uncounted_entries(notes: DataFrame) -> DataFrame:
    """Find notes that resemble a time entry or reset but do not parse as one, with their likely seconds.

    Wrong case, an extra space or a decimal point is enough for every data product to silently omit a note.
    """
    entry_pattern = literal(r"(?i)\b(added|subtracted) ++([0-9.][^\n]*?) of time spent")
    resembles_reset = matches("body", r"(?iU)\s*+removed\s++time\s++spent\W*+")
    duration_text = f"regexp_extract(body, {entry_pattern}, 2)"
    sign = f"IF({ascii_lower(f'regexp_extract(body, {entry_pattern}, 1)')} = 'subtracted', -1, 1)"
    malformed_notes = parse_notes(notes).where(
        f"NOT is_entry AND NOT is_reset AND ({resembles_reset} OR body RLIKE {entry_pattern})"
    )
    return deduplicate_notes(
        malformed_notes, "note_id", *ISSUE_KEY, "author", "created_at", "body"
    ).selectExpr(
        "*",
        f"IF({resembles_reset}, 'reset', 'entry') AS resembles",
        f"try_multiply({sign}, {typed_seconds(ascii_lower(duration_text))}) AS likely_seconds",
    )


def name_conflicts(notes: DataFrame) -> DataFrame:
    """Find usernames that book time under multiple author names, and names shared by multiple usernames.

    Timesheets group by exact author name, so the former splits one person's hours and the latter merges
    the hours of different people.
    """
    name_pairs = materialize(
        deduplicate_notes(
            parse_entry_notes(notes).where(
                "username IS NOT NULL AND author IS NOT NULL"
            )
        )
        .groupBy("username", "author")
        .agg(*exprs("count(*) AS entries", f"{total('seconds')} / {HOUR} AS hours"))
    )
    pairs_with_counts = name_pairs
    for key, count_col in (
        ("username", "names_of_login"),
        ("author", "logins_of_name"),
    ):
        pairs_with_counts = lookup(
            pairs_with_counts,
            name_pairs.groupBy(key).agg(expr(f"count(*) AS {count_col}")),
            [key],
            "left",
        )
    conflicts = pairs_with_counts.where("names_of_login > 1 OR logins_of_name > 1")
    return conflicts.selectExpr(*name_pairs.columns, "names_of_login", "logins_of_name")
