"""Single entry point for a resumable full refresh.

An output is complete once its current release contains a checkpoint file with its row counts and a fingerprint
of the input and settings. The checkpoint is written last, so a partially written output never has one. A restart
skips the outputs whose checkpoint has a matching fingerprint and writes the rest.
"""

import json
from collections.abc import Callable, Collection
from contextlib import suppress
from dataclasses import dataclass, field
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from effortbook.concurrency import run_concurrently
from effortbook.conventions import LOCAL_ZONE
from effortbook.functions.commands import STANDARD_KPIS, Kpis
from effortbook.functions.sql import literal
from effortbook.operators.ledger import build_ledger
from effortbook.operators.notes import compact_notes
from effortbook.operators.rejects import require_no_rejects
from effortbook.operators.snapshot import nest_projects
from effortbook.plans.products import (
    publish_project_model,
    publish_rejects,
    publish_report,
    publish_timesheets,
    report_folder,
    timesheet_folder,
)
from effortbook.schemas import ledger_schema
from effortbook.sources import files
from effortbook.sources.ledger_csv import read_ledger, write_ledger
from effortbook.sources.releases import current_release, current_releases
from effortbook.sources.tables import (
    check_schemas,
    compute_fingerprint,
    publish_table,
    read_published_table,
    read_tracker_data,
)

PRODUCTS = ("ledger", "model", "report", "timesheets", "rejects")
CHECKPOINT_FILE = "_receipt.json"

RowCounts = dict[str, int]


@dataclass(frozen=True)
class _WriteCheckpoints:
    """Runs each write unless a previous run with the same fingerprint (`stamp`) has completed it."""

    spark: SparkSession
    stamp: str

    def ensure(
        self, folder: str, write: Callable[[], dict[str, DataFrame]]
    ) -> RowCounts:
        """Write the output at `folder` unless its checkpoint matches, and return each table's row count.

        `write` must write the tables and return them as read back from storage.
        """
        for release in current_releases(self.spark, folder):
            checkpoint = json.loads(
                files.read_text(self.spark, f"{release}/{CHECKPOINT_FILE}") or "{}"
            )
            if checkpoint.get("stamp") == self.stamp:
                return checkpoint["row_counts"]
        counts = run_concurrently(
            self.spark, {name: df.count for name, df in write().items()}
        )
        checkpoint = json.dumps({"stamp": self.stamp, "row_counts": counts})
        files.write_text(
            self.spark,
            f"{current_release(self.spark, folder)}/{CHECKPOINT_FILE}",
            checkpoint,
        )
        return counts

    def ensure_table(self, folder: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read an intermediate Parquet table, building it first unless its checkpoint matches."""
        self.ensure(folder, lambda: {"rows": publish_table(build(), folder)})
        return read_published_table(self.spark, folder)


@dataclass(frozen=True)
class _ProductPublisher:
    """Provides one method per entry in `PRODUCTS`, which publishes its outputs and returns their row counts."""

    receipts: _WriteCheckpoints
    issues: DataFrame
    notes: DataFrame
    output: str
    year: int
    month: int
    zone: str
    kpis: Kpis
    chosen: Collection[str]
    ledger_lock: Lock = field(default_factory=Lock)

    def _ledger_rows(self) -> DataFrame:
        return build_ledger(self.issues, self.notes, self.zone, self.kpis)

    def _written_ledger(self) -> DataFrame:
        return read_ledger(
            self.issues.sparkSession,
            f"{self.output}/ledger",
            ledger_schema(self.kpis.names),
        )

    def _reported_ledger(self) -> DataFrame:
        """Return the ledger to build the report from.

        If this run writes the ledger, wait for its files to avoid shuffling every note a second time.
        """
        if "ledger" in self.chosen:
            # If the ledger write fails, the ledger step raises the error; the report should still complete.
            with suppress(Exception):
                self.ledger()
                return self._written_ledger()
        return self._ledger_rows()

    def ledger(self) -> RowCounts:
        folder = f"{self.output}/ledger"
        schema = ledger_schema(self.kpis.names)

        def write() -> dict[str, DataFrame]:
            write_ledger(self._ledger_rows(), folder, schema)
            return {"ledger": self._written_ledger()}

        with self.ledger_lock:
            return self.receipts.ensure(folder, write)

    def model(self) -> RowCounts:
        def write() -> dict[str, DataFrame]:
            build_snapshot = partial(
                nest_projects, self.issues, self.notes, self.zone, kpis=self.kpis
            )
            snapshot = self.receipts.ensure_table(
                f"{self.output}/snapshot", build_snapshot
            )
            return publish_project_model(
                snapshot, self.output, kpis=self.kpis
            )._asdict()

        return self.receipts.ensure(f"{self.output}/model", write)

    def report(self) -> RowCounts:
        def write() -> dict[str, DataFrame]:
            return publish_report(
                self._reported_ledger(), self.output, zone=self.zone
            )._asdict()

        return self.receipts.ensure(report_folder(self.output, None), write)

    def timesheets(self) -> RowCounts:
        folder = timesheet_folder(self.output, self.year, self.month)
        write = partial(
            publish_timesheets,
            self.issues,
            self.notes,
            self.output,
            self.year,
            self.month,
        )
        return self.receipts.ensure(folder, lambda: {"timesheets": write()})

    def rejects(self) -> RowCounts:
        write = partial(
            publish_rejects, self.issues, self.notes, self.output, self.kpis
        )
        return self.receipts.ensure(
            f"{self.output}/rejects", lambda: {"rejects": write()}
        )


def full_refresh(
    spark: SparkSession,
    source: str,
    output: str,
    year: int,
    month: int,
    products: Collection[str] = PRODUCTS,
    zone: str = LOCAL_ZONE,
    tracker: str | None = None,
    strict: bool = False,
    kpis: Kpis = STANDARD_KPIS,
) -> DataFrame:
    """Publish the selected `products` from the tables in `source`, and return each output's row count.

    `year` and `month` select the timesheet period. The note text is parsed once into a compact table
    from which all products are built. In `strict` mode, fail before publishing if there are rejects.
    """
    if not products or not set(products) <= set(PRODUCTS):
        raise ValueError(f"Choose products among {', '.join(PRODUCTS)}.")
    check_schemas(spark, source, "issues", "notes")
    checkpoints = _WriteCheckpoints(
        spark,
        f"{compute_fingerprint(spark, source, 'issues', 'notes')} {zone} {tracker!r} {kpis}",
    )
    issues, raw_notes = read_tracker_data(spark, source, tracker)
    if strict:
        require_no_rejects(issues, raw_notes, kpis)
    notes = checkpoints.ensure_table(
        f"{output}/compact_notes", partial(compact_notes, raw_notes, kpis)
    )
    publisher = _ProductPublisher(
        checkpoints, issues, notes, output, year, month, zone, kpis, products
    )
    results = run_concurrently(
        spark, {product: getattr(publisher, product) for product in products}
    )
    rows = (
        f"({literal(name)}, {literal(count)})"
        for counts in results.values()
        for name, count in counts.items()
    )
    return spark.sql(f"VALUES {', '.join(rows)} AS outputs (output, row_count)")
