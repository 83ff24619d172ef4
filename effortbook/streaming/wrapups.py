"""Reminders for projects that were closed without a time-saved report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from effortbook.functions.commands import (
    get_commands_by_name,
    has_command,
    extract_kpi_values,
)
from effortbook.functions.sql import exprs
from effortbook.operators.joins import build_key_set, lookup, semi_join, union_by_name
from effortbook.operators.notes import parse_notes
from effortbook.schemas import ISSUE_KEY, LONG, REMOVED, STRING, TIMESTAMP, struct_type
from effortbook.sources.batch_table import build_pruning_predicate
from effortbook.streaming.job import StreamingJob
from effortbook.workspace import materialize

_FACT_SCHEMA = struct_type(
    kind=STRING,
    project_id=LONG,
    iid=LONG,
    note_id=LONG,
    closed_by=STRING,
    time=TIMESTAMP,
)
_REMINDER_SCHEMA = struct_type(
    note_id=LONG,
    project_id=LONG,
    iid=LONG,
    closed_at=TIMESTAMP,
    deadline=TIMESTAMP,
    closed_by=STRING,
)


def _get_watermark(facts_df: DataFrame, delay_days: int = 0) -> Column:
    return (
        facts_df.where("kind = 'clock'")
        .selectExpr(f"max(time) - INTERVAL {delay_days:d} DAYS")
        .scalar()
    )


class MissingWrapups(StreamingJob):
    """Emits one reminder per close event with no report by its deadline, and retracts it if an on-time report arrives late.

    Each batch is aggregated into three kinds of fact: close events, each issue's first report, and a `clock` row
    with the maximum event time. Deadlines expire against that watermark, so replays are deterministic.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, grace_days: int = 30
    ) -> None:
        super().__init__(spark, base_dir)
        self.grace_days = grace_days
        self.facts = self.table("facts", _FACT_SCHEMA, order=["kind", *ISSUE_KEY])
        self.reminders = self.table(
            "reminders", _REMINDER_SCHEMA, [*ISSUE_KEY, "note_id"]
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        has_timesaved = has_command("body", get_commands_by_name("timesaved"))
        is_report = f"{has_timesaved} AND exists({extract_kpi_values('body', 'timesaved')}, saved -> saved IS NOT NULL)"
        kinds_expr = f"array('clock', CASE WHEN is_closed THEN 'closing' WHEN {is_report} THEN 'report' END)"
        return (
            parse_notes(source_df)
            .selectExpr("*", f"explode({kinds_expr}) AS kind")
            .where("kind IS NOT NULL")
            .selectExpr(
                "kind",
                *(f"IF(kind != 'clock', {name}, NULL) AS {name}" for name in ISSUE_KEY),
                "IF(kind = 'closing', note_id, NULL) AS note_id",
                "IF(kind = 'closing', author, NULL) AS closed_by",
                "created_at",
            )
        )

    def _closings(self, facts_df: DataFrame) -> DataFrame:
        deadline_expr = f"time + INTERVAL {self.grace_days:d} DAYS AS deadline"
        close_events_df = facts_df.where("kind = 'closing'")
        return close_events_df.selectExpr(
            "note_id", *ISSUE_KEY, "time AS closed_at", deadline_expr, "closed_by"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        time_expr = "IF(kind = 'clock', max(created_at), min(created_at)) AS time"
        new_facts_df = self.facts.commit(
            batch_df.groupBy("kind", *ISSUE_KEY, "note_id", "closed_by").agg(
                expr(time_expr)
            ),
            batch_id,
        )
        prior_facts_df = self.facts.read(before=batch_id)
        all_facts_df = union_by_name(prior_facts_df, new_facts_df)
        pending_df = self._closings(
            prior_facts_df.where(
                col("time") >= _get_watermark(prior_facts_df, self.grace_days)
            )
        )
        newly_due_df = union_by_name(self._closings(new_facts_df), pending_df).where(
            expr("deadline") < _get_watermark(all_facts_df)
        )
        newly_reported_df = new_facts_df.where("kind = 'report'").select(*ISSUE_KEY)
        active_reminders_df = self.reminders.read(
            batch_id, build_pruning_predicate(newly_reported_df, ISSUE_KEY)
        )
        candidates_df = materialize(
            union_by_name(
                newly_due_df.selectExpr("*", "false AS is_raised"),
                semi_join(active_reminders_df, newly_reported_df).selectExpr(
                    "*", "true AS is_raised"
                ),
            )
            .groupBy(*exprs(*_REMINDER_SCHEMA.names))
            .agg(expr("bool_or(is_raised) AS is_raised"))
        )
        first_reports_df = (
            semi_join(
                all_facts_df.where(
                    f"kind = 'report' AND {build_pruning_predicate(candidates_df, ISSUE_KEY)}"
                ),
                build_key_set(candidates_df, ISSUE_KEY),
            )
            .groupBy(*ISSUE_KEY)
            .agg(expr("min(time) AS first_report"))
        )
        evaluated_df = lookup(
            candidates_df, first_reports_df, ISSUE_KEY, "left"
        ).selectExpr(
            *_REMINDER_SCHEMA.names,
            "is_raised",
            f"coalesce(first_report <= deadline, false) AS {REMOVED}",
        )
        self.reminders.commit(
            evaluated_df.where(f"{REMOVED} = is_raised").drop("is_raised"), batch_id
        )

    def result(self) -> DataFrame:
        return self.reminders.read()
