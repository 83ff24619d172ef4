"""Build the ledger: a denormalized table with one row per issue and per note, each with the issue's dimensions."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from effortbook.conventions import LOCAL_ZONE
from effortbook.functions.commands import STANDARD_KPIS, Kpis
from effortbook.functions.sql import exprs, to_wide_decimal
from effortbook.functions.times import local_month
from effortbook.operators.commands import note_kpi_column
from effortbook.operators.joins import salted_issue_join, lookup, union_by_name
from effortbook.operators.labels import LEDGER_FUNDING, LEDGER_STATUS, LEDGER_UNIT
from effortbook.operators.notes import (
    parse_entry_and_reset_notes,
    may_have_duplicates,
    prefilter_notes_for_period,
    deduplicate_notes,
    parse_notes,
    with_effective_time,
)
from effortbook.operators.projects import build_issue_headers
from effortbook.operators.reports import filter_by_year
from effortbook.operators.resets import IS_VOIDED, get_last_resets, with_last_reset
from effortbook.schemas import ISSUE_KEY, ledger_schema

LEDGER_KEY = [*ISSUE_KEY, "note_id"]

_TIME_ENTRY_COLUMNS = [
    *LEDGER_KEY,
    "created_at",
    "spent_on",
    "coalesce(seconds, 0) AS time_spent",
]


def build_issue_rows(issues: DataFrame) -> DataFrame:
    """Build the ledger row for each issue."""
    return build_issue_headers(issues).selectExpr(
        *ISSUE_KEY,
        "title AS project",
        LEDGER_UNIT,
        LEDGER_FUNDING,
        "state",
        LEDGER_STATUS,
        "created_at AS time",
        "created_at AS time_created",
        "assignee",
        "time_estimate",
        "total_time_spent",
    )


def _with_time(facts: DataFrame, zone: str) -> DataFrame:
    return with_effective_time(facts, zone).selectExpr(
        "* EXCEPT (spent_on, spent_at)", "spent_at AS time"
    )


def build_note_rows(
    notes: DataFrame, zone: str = LOCAL_ZONE, kpis: Kpis = STANDARD_KPIS
) -> DataFrame:
    """Build the ledger row for each distinct note, before joining dimensions and applying resets."""
    kpi_columns = (note_kpi_column(name, kpis) for name in kpis.names)
    facts = parse_notes(notes).selectExpr(
        *_TIME_ENTRY_COLUMNS,
        "author",
        "coalesce(is_closed, false) AS is_closed",
        *kpi_columns,
    )
    return _with_time(
        facts.dropDuplicates(["note_id"]) if may_have_duplicates(notes) else facts, zone
    )


def zero_reset_time(df: DataFrame) -> DataFrame:
    """Set `time_spent` to 0 on the rows before their issue's `last_reset`.

    Issue rows have a null `created_at`, so they sort before all notes, even notes older than the issue.
    """
    return df.withColumn("time_spent", expr(f"IF({IS_VOIDED}, 0, time_spent)"))


def build_ledger(
    issues: DataFrame,
    notes: DataFrame,
    zone: str = LOCAL_ZONE,
    kpis: Kpis = STANDARD_KPIS,
) -> DataFrame:
    """Build the ledger of all issues and their deduplicated notes, with resets applied. Times are UTC."""
    parsed = parse_notes(notes)
    headers = with_last_reset(build_issue_rows(issues), parsed)
    dimensions = headers.selectExpr(
        *ISSUE_KEY, "project", "unit", "funding", "state", "status", "last_reset"
    )
    ledger = union_by_name(
        headers,
        salted_issue_join(build_note_rows(parsed, zone, kpis), dimensions, notes),
    )
    return zero_reset_time(ledger).select(*ledger_schema(kpis.names).names)


def build_aggregated_ledger(
    issues: DataFrame,
    notes: DataFrame,
    fields: Collection[str] = ("author", "month", "timesaved"),
    year: int | None = None,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Build a pre-aggregated ledger, equivalent to the full one for reports on `year` that need only `fields`.

    Individual notes are joined only to the small resets table, then aggregated before the join to issues.
    """
    prefiltered = prefilter_notes_for_period(notes, year)
    parsed = (
        parse_notes(prefiltered)
        if fields or year is not None
        else parse_entry_and_reset_notes(prefiltered)
    )
    field_exprs = {"author": "author", "timesaved": note_kpi_column("timesaved")}
    facts = _with_time(
        deduplicate_notes(
            parsed,
            *_TIME_ENTRY_COLUMNS,
            *(field_exprs[name] for name in field_exprs if name in fields),
        ),
        zone,
    )
    after_resets = zero_reset_time(
        salted_issue_join(
            filter_by_year(facts, year, zone), get_last_resets(notes), notes, "left"
        )
    )

    group_exprs = {"author": "author", "month": f"{local_month('time', zone)} AS month"}
    measures = ["time_spent", *(["timesaved"] if "timesaved" in fields else [])]
    totals = after_resets.groupBy(
        *exprs(
            *ISSUE_KEY, *(group_exprs[name] for name in group_exprs if name in fields)
        )
    ).agg(
        *exprs(
            "max(time) AS time",
            *(f"sum({to_wide_decimal(name)}) AS {name}" for name in measures),
        )
    )
    headers = build_issue_rows(issues).select(*ISSUE_KEY, "unit", "time")
    return union_by_name(
        filter_by_year(headers, year, zone),
        lookup(totals.drop("month"), headers.drop("time"), ISSUE_KEY),
    )
