"""What notes say: time entries, resets, activity and their order within an issue.

Every operator takes notes in any of three forms: as stored, from `parse_notes` or from `compact_notes`.
Stored rows with the same `note_id` are copies. Steps filter and narrow notes first and drop the copies
afterwards, so that prose never goes through a shuffle.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from effortbook.conventions import LOCAL_ZONE
from effortbook.functions import messages
from effortbook.functions.commands import (
    METADATA_COMMANDS,
    STANDARD_KPIS,
    Kpis,
    has_command,
)
from effortbook.functions.sql import exprs, literal
from effortbook.functions.times import local_month, start_of_day, to_local
from effortbook.operators.ordered import OrderedGroups
from effortbook.schemas import ISSUE_KEY

# The true order of an issue's notes. Dates stated in a body and the order of arrival play no part.
NOTE_ORDER = ["created_at", "note_id"]

BAD_DURATION = "is_entry AND seconds IS NULL"
BAD_DATE = f"is_entry AND {messages.has_entry_date('body')} AND spent_on IS NULL"

# The Bloom filter of repeated ids has this many words of 64 bits at most, which bounds its broadcast.
_BLOOM_FILTER_WORDS = 1 << 19


def _is_parsed(notes: DataFrame) -> bool:
    return "is_entry" in notes.columns


def _with_parsed_fields(notes: DataFrame, is_entry: str) -> DataFrame:
    return notes.withColumn("is_entry", expr(is_entry)).selectExpr(
        "note_id",
        *ISSUE_KEY,
        "author.name AS author",
        "author.username",
        "created_at",
        "body",
        "is_entry",
        f"IF(is_entry, {messages.parse_entry_seconds('body')}, NULL) AS seconds",
        f"IF(is_entry, {messages.parse_entry_date('body')}, NULL) AS spent_on",
        f"body = {literal(messages.RESET)} AS is_reset",
        f"body = {literal(messages.CLOSED)} AS is_closed",
        f"body = {literal(messages.REOPENED)} AS is_reopened",
        f"{messages.is_activity('body')} AS is_activity",
        f"IF({messages.is_duplicate_mark('body')}, {messages.parse_duplicate_target('body')}, NULL) AS duplicate_of",
    )


def parse_notes(notes: DataFrame) -> DataFrame:
    """Notes with the author's name and a column for each fact that the body can state.

    This is a plain projection, so a query pays only for the columns it uses. Flags are null for a null body.
    """
    return (
        notes
        if _is_parsed(notes)
        else _with_parsed_fields(notes, messages.is_time_entry("body"))
    )


def parse_entry_notes(notes: DataFrame) -> DataFrame:
    """The rows of `parse_notes` that book time. Filtering first matches each body once instead of twice."""
    if _is_parsed(notes):
        return notes.where("is_entry")
    return _with_parsed_fields(
        notes.where(messages.is_time_entry("body")), is_entry="true"
    )


def parse_entry_and_reset_notes(notes: DataFrame) -> DataFrame:
    """The rows of `parse_notes` that bear on the time spent: entries and resets."""
    return parse_notes(notes).where("is_entry OR is_reset")


def prefilter_notes_for_period(
    notes: DataFrame, year: int | None, month: int | None = None
) -> DataFrame:
    """The resets, and all notes that can count for a year or a month in any time zone.

    This is a quick test that the scan can apply, to spare most notes the parsing. It lets some others
    through, so the exact filter must still follow.
    """
    if year is None or _is_parsed(notes):
        return notes
    start = datetime(year, month or 1, 1) - timedelta(days=1)
    end = datetime(year, month or 12, 1) + timedelta(days=32)
    written_then = f"created_at >= {literal(start)} AND created_at < {literal(end)}"
    dated_then = messages.has_entry_date(
        "body", f"{year:04d}-{month:02d}-" if month else f"{year:04d}-"
    )
    return notes.where(
        f"({written_then}) OR {dated_then} OR body = {literal(messages.RESET)}"
    )


def _split_duplicate_candidates(notes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that have no copy for certain, and all the others. Only ids are shuffled to tell them apart.

    A Bloom filter of the repeated ids decides. It takes some single notes for repeated, but never the reverse.
    """
    word = f"pmod(xxhash64(note_id), {_BLOOM_FILTER_WORDS}) AS _word"
    bits = " | ".join(f"shiftleft(1L, hash({seed}, note_id))" for seed in range(3))
    repeated = (
        notes.select("note_id")
        .repartition("note_id")
        .groupBy("note_id")
        .count()
        .where("count > 1")
    )
    words = repeated.groupBy(expr(word)).agg(expr(f"bit_or({bits}) AS _bits"))
    probed = notes.selectExpr("*", word).join(broadcast(words), "_word", "left")
    suspect = expr(f"(({bits}) & ~coalesce(_bits, 0L)) = 0")
    return probed.where(~suspect).select(*notes.columns), probed.where(suspect).select(
        *notes.columns
    )


def compact_notes(notes: DataFrame, kpis: Kpis = STANDARD_KPIS) -> DataFrame:
    """Each parsed note once, with its number of `copies` and without prose: worth storing for several products.

    A body stays only if it holds one of the `kpis`, metadata or a bad time entry, so every product
    comes out the same as from the full notes.
    """
    reports = has_command(
        "body", [*kpis.commands, *METADATA_COMMANDS], kpis.ignore_case
    )
    needed = f"IF(is_entry, ({BAD_DURATION}) OR ({BAD_DATE}), {reports})"
    facts = ["* EXCEPT (username, body)", f"IF({needed}, body, NULL) AS body"]
    single, others = (
        parse_notes(part).selectExpr(*facts)
        for part in _split_duplicate_candidates(notes)
    )
    counted = others.groupBy(*others.columns).agg(expr("count(*) AS copies"))
    return single.selectExpr("*", "1L AS copies").unionByName(counted)


def may_have_duplicates(notes: DataFrame) -> bool:
    """Whether a note can occur in several rows, as it can unless the notes are compact."""
    return "copies" not in notes.columns


def deduplicate_notes(notes: DataFrame, *columns: str) -> DataFrame:
    """One row per note, with the given `columns`, among them `note_id`, or with all of them.

    Copies are exact, so chosen columns need only a hash of distinct rows. Without a choice, rows are
    grouped by their id, which sorts them but lets a query drop the columns that it does not use.
    """
    narrow = notes.selectExpr(*columns) if columns else notes
    if not may_have_duplicates(notes):
        return narrow
    return narrow.distinct() if columns else narrow.dropDuplicates(["note_id"])


def with_effective_time(notes: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Add `spent_at`: the start of the stated day in `zone` as UTC, or else the time of writing."""
    return notes.selectExpr(
        "*", f"coalesce({start_of_day('spent_on', zone)}, created_at) AS spent_at"
    )


def local_entry_time(zone: str) -> str:
    """An entry's `spent_at` as wall time in `zone`, without the detour through UTC for a stated day."""
    return f"coalesce(CAST(spent_on AS TIMESTAMP_NTZ), {to_local('created_at', zone)})"


def local_entry_month(zone: str) -> str:
    """The first day of the month of `local_entry_time`."""
    return f"coalesce(trunc(spent_on, 'MM'), {local_month('created_at', zone)})"


def extract_time_entries(notes: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """One row per note that books time, with its signed seconds. Resets are not applied."""
    entries = deduplicate_notes(
        parse_entry_notes(notes),
        "note_id",
        *ISSUE_KEY,
        "author",
        "created_at",
        "seconds",
        "spent_on",
    )
    return with_effective_time(entries, zone)


def sequence_notes(notes: DataFrame) -> DataFrame:
    """Each note with its number within the issue and the note just before it."""
    timeline = OrderedGroups.of(
        deduplicate_notes(notes, "note_id", *ISSUE_KEY, "created_at"),
        ISSUE_KEY,
        NOTE_ORDER,
    )
    return timeline.scan(
        totals={"seq": "1"}, previous={"previous_note_id": "note_id"}
    ).rows


def filter_activity_notes(notes: DataFrame) -> DataFrame:
    """The notes that show work, each with its `year`: that of the stated day, or else the UTC year."""
    active = parse_notes(notes).where("is_activity")
    return deduplicate_notes(
        active,
        "note_id",
        *ISSUE_KEY,
        "created_at",
        "coalesce(year(spent_on), year(created_at)) AS year",
    )


def compute_activity_year(issues: DataFrame, notes: DataFrame) -> DataFrame:
    """Per issue, the low median of its year of creation and the years of its activity notes.

    The median is read off a count per year, so the busiest issue is as small as any other.
    """
    created = issues.selectExpr(
        *ISSUE_KEY, "year(created_at) AS year", "true AS is_issue"
    )
    noted = filter_activity_notes(notes).selectExpr(
        *ISSUE_KEY, "year", "false AS is_issue"
    )
    per_year = (
        created.unionByName(noted)
        .groupBy(*ISSUE_KEY, "year")
        .agg(*exprs("count(*) AS events", "bool_or(is_issue) AS is_issue"))
    )
    issue = "PARTITION BY project_id, iid"
    ranked = per_year.selectExpr(
        *ISSUE_KEY,
        "year",
        "events",
        f"sum(events) OVER ({issue} ORDER BY year) AS so_far",
        f"sum(events) OVER ({issue}) AS all_events",
        f"bool_or(is_issue) OVER ({issue}) AS issue_exists",
    )
    middle = ranked.where(
        "issue_exists AND 2 * so_far >= all_events AND 2 * (so_far - events) < all_events"
    )
    return middle.selectExpr(*ISSUE_KEY, "all_events - 1 AS activity_notes", "year")
