"""Aggregate the ledger into four report datasets covering time spent and time saved.

The `by` parameter adds grouping columns. For example, `by=["project_id"]` reports on each
tracker separately in one job.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from effortbook.conventions import HOUR, LOCAL_ZONE, WORK_DAY
from effortbook.functions.sql import exact_sum, exprs, total, to_wide_decimal
from effortbook.functions.times import in_local_year, local_month
from effortbook.operators.joins import build_key_set, semi_join, union_by_name
from effortbook.operators.ordered import OrderedGroups
from effortbook.schemas import ISSUE_KEY
from effortbook.workspace import materialize


class Report(NamedTuple):
    """The four datasets of a report."""

    time_per_unit: DataFrame
    time_per_unit_month: DataFrame
    person_unit_share: DataFrame
    cumulative_spent_saved: DataFrame


def filter_by_year(
    ledger: DataFrame, year: int | None, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Filter the ledger to `year` in local time, or return it unchanged if `year` is None."""
    return ledger if year is None else ledger.where(in_local_year("time", year, zone))


def _sum_time_spent(ledger: DataFrame, *group_cols: str) -> DataFrame:
    return (
        ledger.where("unit != ''")
        .groupBy(*exprs(*group_cols))
        .agg(expr(f"{total('time_spent')} AS time_spent"))
    )


def time_per_unit(ledger: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum seconds spent per unit. As in all per-unit reports, issues without a unit are excluded."""
    return _sum_time_spent(ledger, *by, "unit")


def seconds_per_unit_month(
    ledger: DataFrame, by: Sequence[str] = (), zone: str = LOCAL_ZONE
) -> DataFrame:
    """Sum seconds spent per unit and local month. Months without ledger rows are omitted."""
    return _sum_time_spent(ledger, *by, "unit", f"{local_month('time', zone)} AS month")


def time_per_unit_month(
    ledger: DataFrame, by: Sequence[str] = (), zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return `seconds_per_unit_month` converted to work days."""
    return seconds_per_unit_month(ledger, by, zone).selectExpr(
        *by, "unit", "month", f"time_spent / {WORK_DAY} AS days"
    )


def time_per_person_unit(ledger: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum seconds spent per non-empty author and unit, for every unit the author wrote a note for."""
    return _sum_time_spent(ledger.where("author != ''"), *by, "author", "unit")


def person_unit_share(ledger: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the percentage of each author's time spent on each unit, or null if their total is 0."""
    author_total = f"sum({to_wide_decimal('time_spent')}) OVER (PARTITION BY {', '.join([*by, 'author'])})"
    return time_per_person_unit(ledger, by).selectExpr(
        "*", f"try_divide(100D * time_spent, {author_total}) AS share_pct"
    )


def project_totals(ledger: DataFrame) -> DataFrame:
    """Return the latest timestamp and total seconds spent and saved per issue with positive savings."""
    agg_exprs = exprs(
        "max(time) AS time",
        f"{total('time_spent')} AS spent_s",
        f"{exact_sum('timesaved')} AS saved_s",
    )
    return ledger.groupBy(*ISSUE_KEY).agg(*agg_exprs).where("saved_s > 0")


def rows_with_savings(ledger: DataFrame) -> DataFrame:
    """Return all ledger rows for issues with positive total time saved."""
    issues_with_savings = materialize(
        project_totals(ledger.where("timesaved IS NOT NULL")).select(*ISSUE_KEY)
    )
    return semi_join(ledger, build_key_set(issues_with_savings, ISSUE_KEY))


def cumulative_spent_saved(ledger: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute cumulative hours spent and saved over `project_totals` in time order, as two rows per issue."""
    order_by = ["time", *(name for name in ISSUE_KEY if name not in by)]
    measures = {name: to_wide_decimal(f"{name}_s") for name in ("spent", "saved")}
    running_totals = OrderedGroups.of(project_totals(ledger), by, order_by).scan(
        totals=measures
    )
    cumulative_hours = running_totals.rows.selectExpr(
        *ISSUE_KEY,
        "time",
        *(f"double({name}) / {HOUR} AS {name}_h" for name in measures),
    )
    return cumulative_hours.unpivot(
        [*ISSUE_KEY, "time"], ["spent_h", "saved_h"], "variable", "value"
    )


def preaggregate_ledger(ledger: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Aggregate the ledger to one row per issue, unit, author and month without affecting report results."""
    group_cols = exprs(
        *ISSUE_KEY, "unit", "author", f"{local_month('time', zone)} AS month"
    )
    agg_exprs = exprs(
        "max(time) AS time",
        *(
            f"sum({to_wide_decimal(name)}) AS {name}"
            for name in ("time_spent", "timesaved")
        ),
    )
    return ledger.groupBy(*group_cols).agg(*agg_exprs).drop("month")


def build_report(
    ledger: DataFrame,
    year: int | None = None,
    by: Sequence[str] = (),
    zone: str = LOCAL_ZONE,
) -> Report:
    """Build the four report datasets, sorted for display, in a single pass over the ledger."""
    preaggregated = materialize(
        preaggregate_ledger(filter_by_year(ledger, year, zone), zone)
    )
    return Report(
        time_per_unit(preaggregated, by).orderBy(*by, "unit"),
        time_per_unit_month(preaggregated, by, zone).orderBy(*by, "unit", "month"),
        person_unit_share(preaggregated, by).orderBy(*by, "author", "unit"),
        cumulative_spent_saved(preaggregated, by).orderBy(
            *by, "time", *ISSUE_KEY, "variable"
        ),
    )


def union_report_datasets(report: Report) -> DataFrame:
    """Union the four datasets into one long-format table with `dataset` and `value` columns."""
    combined = union_by_name(
        report.time_per_unit.selectExpr(
            "*", "'unit_seconds' AS dataset", "CAST(time_spent AS DOUBLE) AS value"
        ),
        report.time_per_unit_month.selectExpr(
            "*", "'unit_month_days' AS dataset", "days AS value"
        ),
        report.person_unit_share.selectExpr(
            "*", "'person_share_pct' AS dataset", "share_pct AS value"
        ),
        report.cumulative_spent_saved.withColumnRenamed("variable", "dataset"),
    )
    return combined.selectExpr(
        "project_id", "dataset", "unit", "author", "month", "iid", "time", "value"
    )
