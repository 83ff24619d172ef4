"""Incrementally maintained views of booked time, built from a stream of notes."""

from pyspark.sql import DataFrame, SparkSession

from effortbook.conventions import HOUR, LOCAL_ZONE, WORK_DAY
from effortbook.functions.sql import exprs, try_to_long, to_wide_decimal, wide_sum
from effortbook.operators.changes import apply_deltas, sum_by_key
from effortbook.operators.joins import build_key_set, lookup, semi_join, union_by_name
from effortbook.operators.labels import LEDGER_UNIT, extract_timesheet_funding
from effortbook.operators.notes import (
    parse_entry_and_reset_notes,
    parse_entry_notes,
    local_entry_month,
    with_effective_time,
)
from effortbook.operators.resets import IS_VOIDED, NOTE_POSITION
from effortbook.operators.timesheets import BOOKING_DAY, daily_postings
from effortbook.schemas import (
    BOOLEAN,
    DATE,
    ISSUE_KEY,
    LONG,
    STRING,
    TIMESTAMP,
    WIDE_DECIMAL,
    struct_type,
)
from effortbook.sources.batch_table import build_pruning_predicate
from effortbook.streaming.job import StreamingJob, append_new_notes

_ENTRY_SCHEMA = struct_type(
    note_id=LONG,
    project_id=LONG,
    iid=LONG,
    author=STRING,
    created_at=TIMESTAMP,
    seconds=LONG,
    spent_on=DATE,
    spent_at=TIMESTAMP,
)
_EVENT_SCHEMA = struct_type(_ENTRY_SCHEMA, is_reset=BOOLEAN)
_LAST_RESET_SCHEMA = struct_type(
    project_id=LONG,
    iid=LONG,
    last_reset=struct_type(created_at=TIMESTAMP, note_id=LONG),
)

_SIGNED_SECONDS = f"sign * {to_wide_decimal('seconds')}"
_ENTRY_COUNT = f"{try_to_long('entries')} AS entries"


class TimeEntries(StreamingJob):
    """Maintains an append-only table of deduplicated time entries and quarantines those with an invalid duration."""

    def __init__(
        self, spark: SparkSession, folder: str, zone: str = LOCAL_ZONE
    ) -> None:
        super().__init__(spark, folder)
        self.zone = zone
        self.entries = self.table("entries", _ENTRY_SCHEMA, order=["note_id"])
        self.quarantine = self.table(
            "quarantine", struct_type(_ENTRY_SCHEMA, bad_text=STRING), order=["note_id"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        entries_df = with_effective_time(parse_entry_notes(stream_df), self.zone)
        return entries_df.selectExpr(
            *_ENTRY_SCHEMA.names, "IF(seconds IS NULL, body, NULL) AS bad_text"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            append_new_notes(
                self.entries,
                batch_df.where("seconds IS NOT NULL").drop("bad_text"),
                batch_id,
            )
            append_new_notes(
                self.quarantine, batch_df.where("seconds IS NULL"), batch_id
            )
        finally:
            batch_df.unpersist()

    def result(self) -> DataFrame:
        return self.entries.read()


class BookingJob(StreamingJob):
    """Base class for jobs that first append every distinct time entry and reset to an event log."""

    def __init__(
        self, spark: SparkSession, folder: str, zone: str = LOCAL_ZONE
    ) -> None:
        super().__init__(spark, folder)
        self.zone = zone
        self.log = self.table("log", _EVENT_SCHEMA, order=[*ISSUE_KEY, "note_id"])
        self.resets = self.table("resets", _LAST_RESET_SCHEMA, ISSUE_KEY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_effective_time(
            parse_entry_and_reset_notes(stream_df), self.zone
        ).selectExpr(*_EVENT_SCHEMA.names)

    def signed_entries(
        self, events_df: DataFrame, pruning_predicate: str, batch_id: int
    ) -> DataFrame:
        """Return the entries added by this batch (`sign` 1) and those retracted by its resets (`sign` -1).

        `pruning_predicate` covers the batch's issues. Earlier entries are read only for issues that the batch resets.
        """
        new_resets_df = events_df.where("is_reset").selectExpr(
            *ISSUE_KEY, f"{NOTE_POSITION} AS last_reset"
        )
        resets_df = (
            union_by_name(
                self.resets.read(batch_id, pruning_predicate).selectExpr(
                    "*", "last_reset AS reset_before"
                ),
                new_resets_df,
            )
            .groupBy(*ISSUE_KEY)
            .agg(
                *exprs(
                    "max(last_reset) AS last_reset", "max(reset_before) AS reset_before"
                )
            )
        )
        changed_resets_df = self.resets.commit(
            resets_df.where("last_reset IS DISTINCT FROM reset_before"), batch_id
        )
        history_df = self.log.read(
            batch_id, build_pruning_predicate(changed_resets_df, ISSUE_KEY)
        ).selectExpr("*", "true AS is_earlier")
        affected_history_df = semi_join(
            history_df, build_key_set(changed_resets_df, ISSUE_KEY)
        )
        was_counted = (
            f"is_earlier AND (reset_before IS NULL OR {NOTE_POSITION} > reset_before)"
        )
        return (
            lookup(
                union_by_name(affected_history_df, events_df).where("NOT is_reset"),
                resets_df,
                ISSUE_KEY,
                "left",
            )
            .selectExpr(
                *_ENTRY_SCHEMA.names,
                f"IF({IS_VOIDED}, 0L, 1L) - IF({was_counted}, 1L, 0L) AS sign",
            )
            .where("sign != 0")
        )


class IssueTimeTotals(BookingJob):
    """Maintains each issue's count of non-voided entries, their net seconds and its last reset time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = struct_type(
            project_id=LONG,
            iid=LONG,
            entries=WIDE_DECIMAL,
            spent_s=WIDE_DECIMAL,
            last_reset_at=TIMESTAMP,
        )
        self.totals = self.table("totals", schema, ISSUE_KEY)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        events_df = append_new_notes(self.log, batch_df, batch_id)
        affected_keys = build_key_set(events_df, ISSUE_KEY)
        pruning_predicate = build_pruning_predicate(events_df, ISSUE_KEY)
        signed_df = self.signed_entries(events_df, pruning_predicate, batch_id)
        combined_df = union_by_name(
            semi_join(self.totals.read(batch_id, pruning_predicate), affected_keys),
            signed_df.selectExpr(
                *ISSUE_KEY, "sign AS entries", f"{_SIGNED_SECONDS} AS spent_s"
            ),
            events_df.where("is_reset").selectExpr(
                *ISSUE_KEY, "created_at AS last_reset_at"
            ),
        )
        sum_exprs = (f"{wide_sum(name)} AS {name}" for name in ("entries", "spent_s"))
        self.totals.commit(
            combined_df.groupBy(*ISSUE_KEY).agg(
                *exprs(*sum_exprs, "max(last_reset_at) AS last_reset_at")
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        spent_expr = f"{try_to_long('spent_s')} AS spent_s"
        return self.totals.read().selectExpr(
            *ISSUE_KEY, _ENTRY_COUNT, spent_expr, "last_reset_at"
        )


class UnitMonthEffort(BookingJob):
    """Maintains work days per unit and month for a static `issues` table. Resets retract booked time."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        issues: DataFrame,
        zone: str = LOCAL_ZONE,
    ) -> None:
        super().__init__(spark, folder, zone)
        self.units = issues.selectExpr(*ISSUE_KEY, LEDGER_UNIT).where("unit != ''")
        self.totals = self.table(
            "totals",
            struct_type(
                unit=STRING, month=DATE, entries=WIDE_DECIMAL, seconds=WIDE_DECIMAL
            ),
            ["unit", "month"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        events_df = append_new_notes(self.log, batch_df, batch_id)
        affected_keys = build_key_set(events_df, ISSUE_KEY)
        pruning_predicate = build_pruning_predicate(events_df, ISSUE_KEY)
        signed_df = self.signed_entries(events_df, pruning_predicate, batch_id).where(
            "seconds IS NOT NULL"
        )
        month_expr = f"{local_entry_month(self.zone)} AS month"
        amounts_df = signed_df.selectExpr(
            *ISSUE_KEY, month_expr, "sign AS entries", f"{_SIGNED_SECONDS} AS seconds"
        )
        monthly_df = sum_by_key(amounts_df, [*ISSUE_KEY, "month"])
        deltas_df = monthly_df.join(
            semi_join(self.units.where(pruning_predicate), affected_keys), ISSUE_KEY
        ).drop(*ISSUE_KEY)
        previous_totals_df = self.totals.read(before=batch_id)
        self.totals.commit(
            apply_deltas(
                previous_totals_df, deltas_df, self.totals.key, empty="entries = 0"
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.totals.read().selectExpr(
            "unit", "month", _ENTRY_COUNT, f"double(seconds) / {WORK_DAY} AS days"
        )


class DailyFundingHours(BookingJob):
    """Maintains timesheet hours per author, day and funding source for a static `issues` table."""

    def __init__(self, spark: SparkSession, folder: str, issues: DataFrame) -> None:
        super().__init__(spark, folder)
        self.sources = extract_timesheet_funding(issues)
        schema = struct_type(
            author=STRING,
            day=DATE,
            funding=STRING,
            entries=WIDE_DECIMAL,
            seconds=WIDE_DECIMAL,
        )
        self.totals = self.table(
            "totals", schema, ["author", "day", "funding"], order=["day", "author"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        events_df = append_new_notes(self.log, batch_df, batch_id)
        funding_df = semi_join(
            self.sources.where(build_pruning_predicate(events_df, ISSUE_KEY)),
            build_key_set(events_df, ISSUE_KEY),
        )
        deltas_df = daily_postings(lookup(events_df, funding_df, ISSUE_KEY)).selectExpr(
            "*", "1 AS entries"
        )
        days_df = events_df.selectExpr("author", f"{BOOKING_DAY} AS day")
        previous_totals_df = semi_join(
            self.totals.read(batch_id, build_pruning_predicate(days_df, ["day"])),
            build_key_set(days_df, days_df.columns),
        )
        self.totals.commit(
            apply_deltas(previous_totals_df, deltas_df, self.totals.key), batch_id
        )

    def result(self) -> DataFrame:
        hours_expr = f"double(seconds) / {HOUR} AS hours"
        return self.totals.read().selectExpr(
            "author", "day", "funding", _ENTRY_COUNT, hours_expr
        )
