"""Ledger and report queries. Reports cover all years and trackers unless a filter is given."""

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from effortbook.conventions import LOCAL_ZONE
from effortbook.functions.commands import Command, Kpis
from effortbook.operators import labels, reports
from effortbook.operators.ledger import build_ledger, build_aggregated_ledger
from effortbook.operators.trackers import TrackerLookupError
from effortbook.plans import refresh
from effortbook.plans.closing import close_year
from effortbook.plans.products import (
    publish_kpi_products,
    publish_ledger,
    publish_report,
    publish_tracker_ledger,
)
from effortbook.queries import defaults
from effortbook.schemas import LEDGER, STRING, struct_type
from effortbook.sources.tables import empty_table, read_table, read_tracker_data
from effortbook.workspace import make_unique_checkpoint_path

_log = logging.getLogger(__name__)


def _load_aggregated_ledger(
    spark: SparkSession,
    source: str,
    year: int | None,
    tracker: str | None,
    *detail: str
) -> DataFrame:
    return build_aggregated_ledger(
        *read_tracker_data(spark, source, tracker), detail, year
    )


def ledger_dimensions(spark: SparkSession, source: str) -> DataFrame:
    """Return each issue's ledger dimensions (unit, funding, status) and its timesheet funding source."""
    return labels.ledger_dimensions(read_table(spark, source, "issues"))


def ledger_build(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    strict: bool = False,
    zone: str = LOCAL_ZONE,
    tracker: str | None = None,
    own_kpis: Sequence[Command] = (),
    ignore_case: bool = False,
) -> DataFrame:
    """Publish the ledger for all trackers as CSV and return the data read back from it.

    The ledger has one row per issue and per distinct note, and is the input to all reports. Invalid values
    are treated as null and written to `rejects`, or raise an error if `strict` is set.
    """
    kpis = Kpis.with_own(own_kpis, ignore_case)
    return publish_ledger(
        *read_tracker_data(spark, source, tracker),
        output or make_unique_checkpoint_path(spark),
        zone,
        strict,
        kpis
    )


def tracker_ledger(
    spark: SparkSession,
    source: str,
    search: str = defaults.TRACKER,
    output: str | None = None,
    must_match: bool = False,
) -> DataFrame:
    """Publish the ledger for the single tracker that matches the partial name `search`.

    Nothing is written if there is no unique match. In that case, raise `TrackerLookupError` if `must_match`
    is set; otherwise log the error and return an empty DataFrame.
    """
    trackers = read_table(spark, source, "trackers")
    issues, notes = read_tracker_data(spark, source)
    try:
        return publish_tracker_ledger(
            trackers,
            issues,
            notes,
            search,
            output or make_unique_checkpoint_path(spark),
        )
    except TrackerLookupError as error:
        if must_match:
            raise
        _log.error("No ledger was written. %s", error)
        return empty_table(spark, struct_type(struct_type(tracker=STRING), LEDGER))


def time_per_unit(
    spark: SparkSession,
    source: str,
    year: int | None = None,
    tracker: str | None = None,
) -> DataFrame:
    """Return the time spent per customer unit, in seconds."""
    return reports.time_per_unit(_load_aggregated_ledger(spark, source, year, tracker))


def time_per_unit_month(
    spark: SparkSession,
    source: str,
    year: int | None = None,
    tracker: str | None = None,
) -> DataFrame:
    """Return the time spent per unit and month, in work days."""
    return reports.time_per_unit_month(
        _load_aggregated_ledger(spark, source, year, tracker, "month")
    )


def time_per_person_unit(
    spark: SparkSession,
    source: str,
    year: int | None = None,
    tracker: str | None = None,
) -> DataFrame:
    """Return the time spent per person and unit, in seconds."""
    return reports.time_per_person_unit(
        _load_aggregated_ledger(spark, source, year, tracker, "author")
    )


def person_unit_share(
    spark: SparkSession,
    source: str,
    year: int | None = None,
    tracker: str | None = None,
) -> DataFrame:
    """Return the percentage of each person's time spent on each unit."""
    return reports.person_unit_share(
        _load_aggregated_ledger(spark, source, year, tracker, "author")
    )


def project_totals(
    spark: SparkSession,
    source: str,
    year: int | None = None,
    tracker: str | None = None,
) -> DataFrame:
    """Return the latest activity and totals for each project that reports time saved."""
    return reports.project_totals(
        _load_aggregated_ledger(spark, source, year, tracker, "timesaved")
    )


def rows_with_savings(
    spark: SparkSession,
    source: str,
    year: int | None = None,
    tracker: str | None = None,
) -> DataFrame:
    """Return the ledger rows that `project_totals` aggregates."""
    return reports.rows_with_savings(
        reports.filter_by_year(
            build_ledger(*read_tracker_data(spark, source, tracker)), year
        )
    )


def cumulative_spent_saved(
    spark: SparkSession,
    source: str,
    year: int | None = None,
    tracker: str | None = None,
) -> DataFrame:
    """Return cumulative hours spent and saved across all projects that report savings."""
    return reports.cumulative_spent_saved(
        _load_aggregated_ledger(spark, source, year, tracker, "timesaved")
    )


def annual_report(
    spark: SparkSession,
    source: str,
    year: int | None = defaults.REPORT_YEAR,
    output: str | None = None,
    tracker: str | None = None,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Publish the report for one year or all years, and return its four datasets as one long-format table.

    The datasets are time per unit, time per unit and month, time per person, and time spent versus time
    saved. Resets from all years are applied before filtering by year.
    """
    ledger = build_aggregated_ledger(
        *read_tracker_data(spark, source, tracker), year=year, zone=zone
    )
    return reports.union_report_datasets(
        publish_report(
            ledger, output or make_unique_checkpoint_path(spark), year, zone=zone
        )
    )


def full_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    products: Collection[str] = refresh.PRODUCTS,
    year: int = defaults.TIMESHEET_YEAR,
    month: int = defaults.TIMESHEET_MONTH,
    zone: str = LOCAL_ZONE,
    tracker: str | None = None,
    strict: bool = False,
    own_kpis: Sequence[Command] = (),
    ignore_case: bool = False,
) -> DataFrame:
    """Publish the selected products (all by default) and return the row count of each output.

    Outputs that an interrupted run already completed from the same input are reused. `year` and `month`
    select the timesheet period.
    """
    output = output or make_unique_checkpoint_path(spark)
    kpis = Kpis.with_own(own_kpis, ignore_case)
    return refresh.full_refresh(
        spark, source, output, year, month, products, zone, tracker, strict, kpis
    )


def annual_tracker_close(
    spark: SparkSession,
    source: str,
    year: int = defaults.CLOSING_YEAR,
    output: str | None = None,
    tracker: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the year-end close: publish each tracker's ledger, project tables, report and twelve months of timesheets."""
    return close_year(
        *read_tracker_data(spark, source, tracker),
        output or make_unique_checkpoint_path(spark),
        year,
        strict
    )


def custom_kpi_products(
    spark: SparkSession,
    source: str,
    own_kpis: Sequence[Command] = defaults.TEAM_KPIS,
    ignore_case: bool = True,
    output: str | None = None,
) -> DataFrame:
    """Publish the ledger and the project model with custom KPI columns, and compare their totals."""
    kpis = Kpis.with_own(own_kpis, ignore_case)
    return publish_kpi_products(
        *read_tracker_data(spark, source),
        output or make_unique_checkpoint_path(spark),
        kpis
    )
