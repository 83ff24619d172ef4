"""Jobs that publish the four data products: ledger, project model, report and timesheets."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from effortbook.concurrency import run_concurrently
from effortbook.conventions import LOCAL_ZONE, TIMESHEET_DAY_HOURS
from effortbook.functions.commands import STANDARD_KPIS, Kpis
from effortbook.functions.sql import exact_sum, exprs, literal
from effortbook.operators.ledger import build_ledger
from effortbook.operators.notes import compact_notes, may_have_duplicates
from effortbook.operators.rejects import find_rejects, require_no_rejects
from effortbook.operators.reports import Report, build_report
from effortbook.operators.snapshot import (
    ProjectModel,
    build_project_model,
    nest_projects,
)
from effortbook.operators.timesheets import build_timesheet
from effortbook.operators.trackers import find_tracker, filter_by_tracker
from effortbook.schemas import ISSUE_KEY, ledger_schema
from effortbook.sources.ledger_csv import read_ledger, write_ledger
from effortbook.sources.releases import current_releases
from effortbook.sources.snapshots import (
    read_projects_json,
    read_snapshot,
    write_projects_json,
    write_snapshot,
)
from effortbook.sources.tables import publish_table, publish_tables
from effortbook.workspace import write_through


def materialize_parsed_notes(notes: DataFrame, kpis: Kpis = STANDARD_KPIS) -> DataFrame:
    """Parse the note text once and materialize a compact table for reuse across a job's steps."""
    return (
        write_through(compact_notes(notes, kpis))
        if may_have_duplicates(notes)
        else notes
    )


def publish_rejects(
    issues: DataFrame, notes: DataFrame, output: str, kpis: Kpis = STANDARD_KPIS
) -> DataFrame:
    """Write all invalid values to the quarantine table `rejects`."""
    return publish_table(find_rejects(issues, notes, kpis), f"{output}/rejects")


def _write_with_rejects(
    write: Callable[[], None],
    issues: DataFrame,
    notes: DataFrame,
    output: str,
    strict: bool,
    kpis: Kpis,
) -> None:
    """Write a product and its input's `rejects` concurrently, or neither if `strict` validation fails."""
    if strict:
        require_no_rejects(issues, notes, kpis)
    steps = {
        "product": write,
        "rejects": lambda: publish_rejects(issues, notes, output, kpis),
    }
    run_concurrently(issues.sparkSession, steps)


def publish_ledger(
    issues: DataFrame,
    notes: DataFrame,
    output: str,
    zone: str = LOCAL_ZONE,
    strict: bool = False,
    kpis: Kpis = STANDARD_KPIS,
) -> DataFrame:
    """Write the CSV `ledger` and its `rejects`. In `strict` mode, fail before publishing if there are rejects."""
    notes, path, schema = (
        materialize_parsed_notes(notes, kpis),
        f"{output}/ledger",
        ledger_schema(kpis.names),
    )

    def write() -> None:
        write_ledger(build_ledger(issues, notes, zone, kpis), path, schema)

    _write_with_rejects(write, issues, notes, output, strict, kpis)
    return read_ledger(issues.sparkSession, path, schema)


def publish_tracker_ledger(
    trackers: DataFrame,
    issues: DataFrame,
    notes: DataFrame,
    search: str,
    output: str,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Publish the ledger of the tracker matching `search`, and return it with the tracker path in a `tracker` column.

    Raises `TrackerLookupError` before anything is written unless exactly one tracker matches.
    """
    project_id, path = find_tracker(trackers, search)
    ledger = publish_ledger(
        filter_by_tracker(issues, project_id),
        filter_by_tracker(notes, project_id),
        output,
        zone,
    )
    return ledger.selectExpr(f"{literal(path)} AS tracker", "*")


def publish_snapshot(
    issues: DataFrame,
    notes: DataFrame,
    output: str,
    zone: str = LOCAL_ZONE,
    strict: bool = False,
    kpis: Kpis = STANDARD_KPIS,
) -> DataFrame:
    """Write the project `snapshot` and its `rejects`. In `strict` mode, fail before publishing if there are rejects."""
    notes, path = materialize_parsed_notes(notes, kpis), f"{output}/snapshot"

    def write() -> None:
        write_snapshot(nest_projects(issues, notes, zone, kpis=kpis), path)

    _write_with_rejects(write, issues, notes, output, strict, kpis)
    return read_snapshot(issues.sparkSession, path)


def publish_projects_json(snapshot: DataFrame, output: str) -> DataFrame:
    """Write the project records as JSON lines to `projects_json`."""
    write_projects_json(snapshot, f"{output}/projects_json")
    return read_projects_json(snapshot.sparkSession, f"{output}/projects_json")


def publish_project_model(
    snapshot: DataFrame,
    output: str,
    exclude: Collection[str] = (),
    include_flags: bool = False,
    kpis: Kpis = STANDARD_KPIS,
) -> ProjectModel:
    """Write the six analysis tables derived from a snapshot under `model`."""
    tables = build_project_model(snapshot, exclude, include_flags, kpis)._asdict()
    return ProjectModel(
        **publish_tables(snapshot.sparkSession, tables, f"{output}/model")
    )


def publish_kpi_products(
    issues: DataFrame, notes: DataFrame, output: str, kpis: Kpis
) -> DataFrame:
    """Write the ledger and the project model with the given `kpis`, and return KPI totals per issue and `product`."""
    notes = materialize_parsed_notes(notes, kpis)
    ledger = publish_ledger(issues, notes, output, kpis=kpis)
    write_snapshot(nest_projects(issues, notes, kpis=kpis), f"{output}/snapshot")
    model = publish_project_model(
        read_snapshot(issues.sparkSession, f"{output}/snapshot"), output, kpis=kpis
    )
    ledger_totals = ledger.groupBy(*ISSUE_KEY).agg(
        *exprs(*(f"{exact_sum(name)} AS {name}" for name in kpis.names))
    )
    model_totals = model.projects.selectExpr(
        *ISSUE_KEY, "'projects' AS product", *kpis.names
    )
    return model_totals.unionByName(
        ledger_totals.selectExpr("*", "'ledger' AS product")
    )


def report_folder(output: str, year: int | None) -> str:
    """Return the report path for `year`, or for all years if `year` is None."""
    return f"{output}/report/{'all' if year is None else year}"


def publish_report(
    ledger: DataFrame,
    output: str,
    year: int | None = None,
    by: Sequence[str] = (),
    zone: str = LOCAL_ZONE,
) -> Report:
    """Write the four sorted datasets of a report, leaving other years' reports unchanged."""
    datasets = build_report(ledger, year, by, zone)._asdict()
    return Report(
        **publish_tables(ledger.sparkSession, datasets, report_folder(output, year))
    )


def timesheet_folder(output: str, year: int, month: int) -> str:
    """Return the path of a monthly partition of the `timesheets` table."""
    return f"{output}/timesheets/{year:04d}-{month:02d}"


def publish_timesheets(
    issues: DataFrame,
    notes: DataFrame,
    output: str,
    year: int,
    month: int,
    day_hours: float = TIMESHEET_DAY_HOURS,
    apply_resets: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Write one month's timesheets for all staff, leaving other months unchanged.

    In `strict` mode, fail before publishing if there are rejects.
    """
    if strict:
        require_no_rejects(issues, notes)
    timesheets = build_timesheet(
        issues, notes, year, month, day_hours=day_hours, apply_resets=apply_resets
    )
    return publish_table(timesheets, timesheet_folder(output, year, month))


def read_timesheets(spark: SparkSession, output: str) -> DataFrame:
    """Read the timesheets for all published months."""
    return spark.read.parquet(*current_releases(spark, f"{output}/timesheets/*"))
