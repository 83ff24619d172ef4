"""Streaming aggregates maintained incrementally from change feeds that include updates and deletes."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from effortbook.functions.commands import (
    KPI_COMMANDS,
    KPI_NAMES,
    has_command,
    extract_kpi_values,
)
from effortbook.functions.sql import try_to_long, struct, to_wide_decimal
from effortbook.operators.changes import apply_deltas, get_newer_versions, sum_by_key
from effortbook.operators.joins import build_key_set, semi_join
from effortbook.operators.labels import LEDGER_STATUS, LEDGER_UNIT
from effortbook.operators.notes import deduplicate_notes
from effortbook.operators.versions import VERSION_ORDER, with_version_columns
from effortbook.schemas import (
    BOOLEAN,
    ISSUE_KEY,
    LONG,
    STRING,
    TIMESTAMP,
    WIDE_DECIMAL,
    struct_type,
)
from effortbook.sources.batch_table import (
    INITIAL_LOAD,
    BatchTable,
    build_pruning_predicate,
)
from effortbook.streaming.job import StreamingJob

_VERSION_SCHEMA = struct_type(
    project_id=LONG, iid=LONG, updated_at=TIMESTAMP, event_id=LONG, is_deleted=BOOLEAN
)


class CorrectedTotals(StreamingJob):
    """Stores the latest version of each record and updates the totals by the delta from its previous version."""

    versions: BatchTable
    totals: BatchTable
    empty_total: str

    @abstractmethod
    def contributions(self, versions_df: DataFrame) -> DataFrame:
        """Return each non-deleted version's contribution to the totals, multiplied by its `sign`."""

    def load(self, snapshot_df: DataFrame) -> None:
        """Initialize the tables from a snapshot with one row per record. Idempotent across restarts."""
        versions_df = self.versions.commit(
            self.prepare(with_version_columns(snapshot_df)), INITIAL_LOAD
        )
        contributions_df = self.contributions(versions_df.selectExpr("*", "1L AS sign"))
        self.totals.commit(sum_by_key(contributions_df, self.totals.key), INITIAL_LOAD)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self.versions.read(
            batch_id, build_pruning_predicate(batch_df, self.versions.key)
        )
        newer_df = self.versions.commit(
            get_newer_versions(existing_df, batch_df, self.versions.key), batch_id
        )
        unpivot_expr = f"stack(2, {struct(self.versions.schema.names)}, 1L, replaced, -1L) AS (version, sign)"
        signed_df = (
            newer_df.selectExpr(unpivot_expr)
            .selectExpr("version.*", "sign")
            .where("NOT is_deleted")
        )
        deltas_df = self.contributions(signed_df)
        predicate = (
            build_pruning_predicate(deltas_df, ISSUE_KEY)
            if set(ISSUE_KEY) <= set(self.totals.key)
            else "true"
        )
        totals_df = semi_join(
            self.totals.read(batch_id, predicate),
            build_key_set(deltas_df, self.totals.key),
        )
        self.totals.commit(
            apply_deltas(totals_df, deltas_df, self.totals.key, self.empty_total),
            batch_id,
        )

    def result(self) -> DataFrame:
        key_columns = self.totals.key
        measures = (
            f"{try_to_long(name)} AS {name}"
            for name in self.totals.schema.names
            if name not in key_columns
        )
        return self.totals.read().selectExpr(*key_columns, *measures)


class KpiCorrections(CorrectedTotals):
    """Maintains per-issue KPI totals as the notes that report them are inserted, updated and deleted."""

    empty_total = "lines = 0"

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        reported_type = ArrayType(struct_type(kpi_name=STRING, amounts=ArrayType(LONG)))
        totals_schema = struct_type(
            project_id=LONG,
            iid=LONG,
            kpi_name=STRING,
            total=WIDE_DECIMAL,
            lines=WIDE_DECIMAL,
        )
        self.versions = self.table(
            "versions",
            struct_type(_VERSION_SCHEMA, note_id=LONG, reported=reported_type),
            ["note_id"],
        )
        self.totals = self.table("totals", totals_schema, [*ISSUE_KEY, "kpi_name"])

    def load(self, snapshot_df: DataFrame) -> None:
        """Load only notes with KPI commands. The rest need no state, as any change event supersedes a snapshot row."""
        super().load(
            deduplicate_notes(snapshot_df.where(has_command("body", KPI_COMMANDS)))
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        kpi_structs = ", ".join(
            f"struct('{name}' AS kpi_name, {extract_kpi_values('body', name)} AS amounts)"
            for name in KPI_NAMES
        )
        reported_expr = f"IF({has_command('body', KPI_COMMANDS)}, array({kpi_structs}), NULL) AS reported"
        return source_df.selectExpr(
            *ISSUE_KEY, *VERSION_ORDER, "is_deleted", "note_id", reported_expr
        )

    def contributions(self, versions_df: DataFrame) -> DataFrame:
        return (
            versions_df.selectExpr(*ISSUE_KEY, "sign", "inline(reported)")
            .selectExpr("*", "explode(amounts) AS amount")
            .where("amount IS NOT NULL")
            .selectExpr(
                *ISSUE_KEY,
                "kpi_name",
                f"sign * {to_wide_decimal('amount')} AS total",
                "sign AS lines",
            )
        )


class StatusBoard(CorrectedTotals):
    """Maintains the count, estimated time and time spent of open projects by unit and status."""

    empty_total = "open_projects = 0"

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        versions_schema = struct_type(
            _VERSION_SCHEMA,
            state=STRING,
            unit=STRING,
            status=STRING,
            time_estimate=LONG,
            total_time_spent=LONG,
        )
        totals_schema = struct_type(
            unit=STRING,
            status=STRING,
            open_projects=WIDE_DECIMAL,
            estimate_s=WIDE_DECIMAL,
            spent_s=WIDE_DECIMAL,
        )
        self.versions = self.table("versions", versions_schema, ISSUE_KEY)
        self.totals = self.table("totals", totals_schema, ["unit", "status"])

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return source_df.selectExpr(
            *ISSUE_KEY,
            *VERSION_ORDER,
            "is_deleted",
            "state",
            LEDGER_UNIT,
            LEDGER_STATUS,
            "time_stats.*",
        )

    def contributions(self, versions_df: DataFrame) -> DataFrame:
        return versions_df.where("state = 'opened'").selectExpr(
            "unit",
            "status",
            "sign AS open_projects",
            f"sign * {to_wide_decimal('time_estimate')} AS estimate_s",
            f"sign * {to_wide_decimal('total_time_spent')} AS spent_s",
        )
