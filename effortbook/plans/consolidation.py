"""Consolidate live trackers, JSON exports and archived CSV ledgers into one organisation-wide ledger."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from effortbook.concurrency import run_concurrently
from effortbook.conventions import LOCAL_ZONE
from effortbook.functions.sql import exprs, total
from effortbook.functions.times import to_local
from effortbook.operators.joins import anti_join, build_key_set, union_by_name
from effortbook.operators.ledger import build_ledger
from effortbook.plans.ingest import ingest_exports, ingest_ledger_files
from effortbook.plans.products import materialize_parsed_notes, publish_rejects
from effortbook.schemas import LEDGER, STRING
from effortbook.sources.tables import publish_table
from effortbook.workspace import materialize


def _exclude_covered_trackers(
    ledger: DataFrame, *preferred_sources: DataFrame
) -> DataFrame:
    covered_ids = materialize(
        union_by_name(*(df.select("project_id") for df in preferred_sources)).distinct()
    )
    return anti_join(ledger, build_key_set(covered_ids, ["project_id"]))


def publish_consolidated_ledger(
    live: tuple[DataFrame, DataFrame],
    export_lines: tuple[DataFrame, DataFrame],
    archive: DataFrame,
    output: str,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Write `joint_ledger`, taking each tracker's rows from its highest-priority `source`.

    The priority order is `live`, `export_lines`, then `archive`; the first two are (issues, notes) pairs.
    Empty strings are converted to null. Invalid records go to the `live`, `export` and `archive`
    folders under `output`.
    """

    def process_source(
        source: str, issues: DataFrame, notes: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        notes = materialize_parsed_notes(notes)
        publish_rejects(issues, notes, f"{output}/{source}")
        return issues, build_ledger(issues, notes, zone).withColumn(
            "source", lit(source)
        )

    steps = {
        "live": lambda: process_source("live", *live),
        "export": lambda: process_source(
            "export", *ingest_exports(*export_lines, f"{output}/export")
        ),
        "archive": lambda: ingest_ledger_files(archive, f"{output}/archive").withColumn(
            "source", lit("archive")
        ),
    }
    (issues, live_ledger), (export_issues, export_ledger), archive_ledger = (
        run_concurrently(archive.sparkSession, steps).values()
    )
    consolidated = union_by_name(
        live_ledger,
        _exclude_covered_trackers(export_ledger, issues),
        _exclude_covered_trackers(archive_ledger, issues, export_issues),
    )
    columns = (
        f"nullif({f.name}, '') AS {f.name}" if f.dataType == STRING else f.name
        for f in LEDGER
    )
    return publish_table(
        consolidated.selectExpr(*columns, "source"), f"{output}/joint_ledger"
    )


def summarize_trackers(
    trackers: DataFrame, ledger: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Aggregate a consolidated ledger's row counts, project counts and seconds by tracker, local year and unit.

    Trackers with no ledger rows are included with zeros.
    """
    measures = {
        "ledger_rows": "count(*)",
        "project_count": "count(DISTINCT iid)",
        "spent_s": total("time_spent"),
        "saved_s": total("timesaved"),
    }
    grouped = ledger.groupBy(
        *exprs(
            "project_id", "source", f"year({to_local('time', zone)}) AS year", "unit"
        )
    )
    totals = grouped.agg(
        *exprs(*(f"{measure} AS {name}" for name, measure in measures.items()))
    )
    return totals.join(trackers, "project_id", "full").selectExpr(
        "project_id",
        "path_with_namespace AS tracker",
        "coalesce(source, 'none') AS source",
        "year",
        "unit",
        *(f"IF(source IS NULL, 0, {name}) AS {name}" for name in measures),
    )
