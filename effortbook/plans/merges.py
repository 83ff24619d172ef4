"""Jobs that incrementally update stored tables from the change feeds, writing only changed rows."""

from pyspark.sql import DataFrame, SparkSession

from effortbook.conventions import LOCAL_ZONE
from effortbook.operators.changes import compute_changes, get_newer_versions
from effortbook.operators.joins import build_key_set, semi_join, union_by_name
from effortbook.operators.ledger import LEDGER_KEY, build_ledger
from effortbook.operators.versions import (
    TRACKED_COLUMNS,
    apply_issue_updates,
    apply_note_updates,
    build_issue_history,
    select_tracked_columns,
)
from effortbook.plans.products import materialize_parsed_notes
from effortbook.schemas import (
    BOOLEAN,
    ISSUE_KEY,
    ISSUE_UPDATES,
    LEDGER,
    LONG,
    NOTE_UPDATES,
    REMOVED,
    STRING,
    TIMESTAMP,
    struct_type,
)
from effortbook.sources.batch_table import BatchTable, build_pruning_predicate
from effortbook.workspace import materialize

_TRACKED_SCHEMA = struct_type(**dict.fromkeys(TRACKED_COLUMNS, STRING))
_VERSIONS_SCHEMA = struct_type(
    struct_type(
        project_id=LONG,
        iid=LONG,
        updated_at=TIMESTAMP,
        event_id=LONG,
        is_deleted=BOOLEAN,
    ),
    _TRACKED_SCHEMA,
)
_PERIODS_SCHEMA = struct_type(
    struct_type(project_id=LONG, iid=LONG, valid_from=TIMESTAMP, valid_to=TIMESTAMP),
    _TRACKED_SCHEMA,
)


def issue_store(spark: SparkSession, output: str) -> BatchTable:
    """Return the table holding the latest version of each issue, including tombstones."""
    return BatchTable(spark, f"{output}/issue_store", ISSUE_UPDATES, ISSUE_KEY)


def note_store(spark: SparkSession, output: str) -> BatchTable:
    """Return the table holding the latest version of each note, including tombstones."""
    return BatchTable(spark, f"{output}/note_store", NOTE_UPDATES, ["note_id"])


def merge_feed(store: BatchTable, events: DataFrame) -> DataFrame:
    """Upsert a batch of events into a store and return the events that were applied.

    Out-of-order and duplicate events are safe because only newer versions are written. Only keys and
    version numbers are read from the store, and the scan is pruned to the key ranges of the events.
    """
    existing = store.read(within=build_pruning_predicate(events, store.key))
    return store.commit(
        get_newer_versions(existing, events, store.key).drop("replaced"),
        store.next_batch(),
    )


def read_active_rows(store: BatchTable) -> DataFrame:
    """Read the issues or notes in a store, excluding deleted rows."""
    return store.read().where("NOT is_deleted")


def ledger_store(spark: SparkSession, output: str) -> BatchTable:
    """Return the ledger table used for incremental refreshes."""
    return BatchTable(spark, f"{output}/ledger_store", LEDGER, LEDGER_KEY)


def refresh_ledger(
    ledger: BatchTable,
    issues: DataFrame,
    notes: DataFrame,
    issue_updates: DataFrame,
    note_updates: DataFrame,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Rebuild the ledger rows of issues affected by the change feeds, then commit and return the changes.

    The feeds must contain all events since the `issues` and `notes` snapshots. A note event also affects the
    issue that the note currently belongs to in the ledger, in case the note has moved.
    """
    existing_notes = semi_join(
        ledger.read(within=build_pruning_predicate(note_updates, ["note_id"])),
        build_key_set(note_updates, ["note_id"]),
    )
    affected_issues = union_by_name(
        *(df.select(*ISSUE_KEY) for df in (issue_updates, note_updates, existing_notes))
    )
    affected_issues = materialize(affected_issues.distinct())
    affected_keys = build_key_set(affected_issues, ISSUE_KEY)
    pruning_predicate = build_pruning_predicate(affected_issues, ISSUE_KEY)
    existing = ledger.read(within=pruning_predicate)
    rebuilt = build_ledger(
        apply_issue_updates(
            semi_join(issues.where(pruning_predicate), affected_keys), issue_updates
        ),
        materialize_parsed_notes(
            apply_note_updates(
                semi_join(notes.where(pruning_predicate), affected_keys), note_updates
            )
        ),
        zone,
    )
    changes = ledger.commit(
        compute_changes(semi_join(existing, affected_keys), rebuilt, LEDGER_KEY),
        ledger.next_batch(),
    )
    return changes.selectExpr(
        *LEDGER_KEY,
        f"CASE WHEN replaced IS NULL THEN 'insert' WHEN {REMOVED} THEN 'delete' ELSE 'update' END AS change",
        "replaced.unit AS old_unit",
        "unit AS new_unit",
        "replaced.time_spent AS old_time_spent",
        "time_spent AS new_time_spent",
    )


def history_store(spark: SparkSession, output: str) -> BatchTable:
    """Return the table of validity periods produced by `build_issue_history`."""
    return BatchTable(
        spark, f"{output}/issue_history", _PERIODS_SCHEMA, [*ISSUE_KEY, "valid_from"]
    )


def extend_history(versions: DataFrame, output: str) -> DataFrame:
    """Ingest issue versions in any order, rebuild the affected issues' validity periods, and return the history.

    Versions are kept in a narrow, deduplicated log because a late-arriving version can split any period.
    """
    spark = versions.sparkSession
    version_log = BatchTable(
        spark, f"{output}/issue_versions", _VERSIONS_SCHEMA, sorted_by=ISSUE_KEY
    )
    history = history_store(spark, output)
    incoming = materialize(select_tracked_columns(versions))
    affected_keys = build_key_set(incoming, ISSUE_KEY)
    pruning_predicate = build_pruning_predicate(incoming, ISSUE_KEY)
    version_log.commit(
        incoming.subtract(version_log.read(within=pruning_predicate)),
        version_log.next_batch(),
    )
    rebuilt = build_issue_history(
        semi_join(version_log.read(within=pruning_predicate), affected_keys)
    )
    existing = semi_join(history.read(within=pruning_predicate), affected_keys)
    history.commit(
        compute_changes(existing, rebuilt, history.key), history.next_batch()
    )
    return history.read()
