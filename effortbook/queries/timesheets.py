"""Queries for timesheets and the finance reports derived from them."""

from pyspark.sql import DataFrame, SparkSession

from effortbook.conventions import TIMESHEET_DAY_HOURS
from effortbook.operators import timesheets
from effortbook.operators.rejects import require_no_rejects
from effortbook.plans.products import publish_timesheets
from effortbook.queries import defaults
from effortbook.sources.tables import read_tracker_data
from effortbook.workspace import make_unique_checkpoint_path


def _load_daily_funding(spark: SparkSession, source: str) -> DataFrame:
    return timesheets.daily_funding(*read_tracker_data(spark, source))


def daily_funding_hours(spark: SparkSession, source: str) -> DataFrame:
    """Return net hours per person, day and funding source over the full history."""
    return timesheets.daily_funding_hours(_load_daily_funding(spark, source))


def monthly_funding_charges(spark: SparkSession, source: str) -> DataFrame:
    """Return the hours to charge to each funding source on each person's monthly timesheet."""
    return timesheets.active_funding(_load_daily_funding(spark, source))


def overbooked_days(
    spark: SparkSession, source: str, day_hours: float = TIMESHEET_DAY_HOURS
) -> DataFrame:
    """Return the days on which a person's separately funded hours exceed `day_hours`."""
    return timesheets.overbooked_days(_load_daily_funding(spark, source), day_hours)


def timesheet_person_month(
    spark: SparkSession,
    source: str,
    name: str = defaults.TIMESHEET_PERSON,
    year: int = defaults.TIMESHEET_YEAR,
    month: int = defaults.TIMESHEET_MONTH,
    day_hours: float = TIMESHEET_DAY_HOURS,
    apply_resets: bool = False,
    tracker: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return one person's timesheet for one month, ordered by day.

    Each separately funded source has one row per day, and `Base` holds the remainder of the working day.
    """
    issues, notes = read_tracker_data(spark, source, tracker)
    if strict:
        require_no_rejects(issues, notes)
    timesheet = timesheets.build_timesheet(
        issues, notes, year, month, name, day_hours, apply_resets
    )
    return timesheet.drop("author").orderBy("day", "is_base", "funding")


def timesheets_all_staff(
    spark: SparkSession,
    source: str,
    year: int = defaults.TIMESHEET_YEAR,
    month: int = defaults.TIMESHEET_MONTH,
    output: str | None = None,
    day_hours: float = TIMESHEET_DAY_HOURS,
    apply_resets: bool = False,
    tracker: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish one month of timesheets for all staff for the finance office, leaving other months unchanged."""
    issues, notes = read_tracker_data(spark, source, tracker)
    output = output or make_unique_checkpoint_path(spark)
    return publish_timesheets(
        issues, notes, output, year, month, day_hours, apply_resets, strict
    )
