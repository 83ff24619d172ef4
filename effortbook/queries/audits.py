"""Audit and reconciliation queries."""

from pyspark.sql import DataFrame, SparkSession

from effortbook.analytics import audits, reconciliations
from effortbook.sources.tables import read_table, read_tracker_data


def reset_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report where resets cleared logged time, who made the last reset and how much time was lost."""
    return audits.reset_audit(read_table(spark, source, "notes"))


def double_bookings(
    spark: SparkSession, source: str, within_minutes: int = 10
) -> DataFrame:
    """Find likely duplicate time entries."""
    return audits.double_bookings(read_table(spark, source, "notes"), within_minutes)


def time_total_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Find issues whose recorded total does not match their time entries, and entries with no matching issue."""
    return reconciliations.time_total_reconciliation(*read_tracker_data(spark, source))


def kpi_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Explain differences in project KPI totals between the ledger and the project model."""
    return reconciliations.kpi_reconciliation(*read_tracker_data(spark, source))


def kpis_ignoring_case(spark: SparkSession, source: str) -> DataFrame:
    """Report the amounts missing from each tracker's KPI totals because of miscapitalised commands."""
    return reconciliations.kpis_ignoring_case(*read_tracker_data(spark, source))


def timesheet_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Find mismatches between timesheets and project reports by person and month."""
    return reconciliations.timesheet_reconciliation(*read_tracker_data(spark, source))


def month_close_restatement(spark: SparkSession, source: str) -> DataFrame:
    """Show how each month's reported time changed after month end."""
    return reconciliations.month_close_restatement(*read_tracker_data(spark, source))


def procedure_findings(spark: SparkSession, source: str) -> DataFrame:
    """List each project's violations of the team's tracking procedure."""
    return audits.procedure_findings(*read_tracker_data(spark, source))


def uncounted_entries(spark: SparkSession, source: str) -> DataFrame:
    """Find notes that look like a time entry or a reset but are not counted as one."""
    return audits.uncounted_entries(read_table(spark, source, "notes"))


def name_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find spelling variants that split a person's timesheet, and name collisions that merge timesheets."""
    return audits.name_conflicts(read_table(spark, source, "notes"))
