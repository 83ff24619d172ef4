"""Test merges into stored tables with late-arriving events, duplicate events and interrupted writes."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from effortbook.operators.ledger import build_ledger
from effortbook.operators.versions import with_version_columns
from effortbook.plans import merges
from effortbook.queries.loading import issue_history, ledger_incremental_refresh
from effortbook.queries.plain_sql import render_plain_sql
from effortbook.schemas import LONG, REMOVED, struct_type
from effortbook.sources.arrivals import split_feed
from effortbook.sources.batch_table import (
    INITIAL_LOAD,
    BatchTable,
    build_pruning_predicate,
)
from effortbook.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    make_change_event,
    make_issue,
    make_note,
    collect_rows,
    run_sql,
    table,
    write_tables,
)


def test_compaction_preserves_table_state_at_each_batch(spark, tmp_path):
    store = BatchTable(
        spark, str(tmp_path), struct_type(id=LONG, value=LONG), ["id"], compact_every=3
    )
    expected_states = [{}]
    for batch_id in range(8):
        upserted_id, deleted_id = batch_id % 3 or None, (batch_id + 1) % 3 or None
        changes_sql = f"VALUES ({upserted_id}, {batch_id}L, false), ({deleted_id}, NULL, true), ({10 + batch_id}L, 0, NULL)"
        store.commit(
            spark.sql(
                f"{changes_sql.replace('None', 'NULL')} AS changes (id, value, {REMOVED})"
            ),
            batch_id,
        )
        remaining = {
            key: value
            for key, value in expected_states[-1].items()
            if key != deleted_id
        }
        expected_states.append(remaining | {upserted_id: batch_id, 10 + batch_id: 0})
    for batch_id in (0, 3, 5, 7, 8):
        assert_same_rows(
            collect_rows(store.read(before=batch_id)),
            list(expected_states[batch_id].items()),
        )
    superseded = [Path(folder).name.rsplit("-", 1)[0] for folder in store.superseded()]
    assert superseded == [*(f"batch-{n:09d}" for n in range(6)), "full-000000003"]


@pytest.mark.parametrize("key", [["id"], []])
def test_small_batches_do_not_rewrite_large_table(spark, tmp_path, key):
    store = BatchTable(
        spark, str(tmp_path), struct_type(id=LONG, value=LONG), key, compact_every=3
    )
    store.commit(spark.range(100).selectExpr("id", "0L AS value"), INITIAL_LOAD)
    for batch_id in range(1, 8):
        store.commit(
            spark.sql(
                f"SELECT {batch_id % 4}L AS id, {batch_id}L AS value, {batch_id == 4} AS {REMOVED}"
            ),
            batch_id,
        )
    assert (
        sorted(path.name[:3] for path in tmp_path.iterdir())
        == ["bat"] * 8 + ["run"] * 2
    )
    changed_rows = [(1, 5), (2, 6), (3, 7)] + (
        [] if key else [(1, 1), (2, 2), (3, 3), *((n, 0) for n in range(4))]
    )
    assert_same_rows(
        collect_rows(store.read()), changed_rows + [(n, 0) for n in range(4, 100)]
    )
    assert [int(folder.split("-")[-2]) for folder in store.superseded()] == [
        1,
        2,
        3,
        4,
        5,
    ]


@pytest.mark.usefixtures("cluster_like")
def test_small_batch_skips_files_without_matching_keys(spark, tmp_path):
    store = merges.note_store(spark, str(tmp_path))
    notes = table(
        spark,
        "notes",
        [make_note(n * 7919 % 20_000, 1, "2024-01-01", "old") for n in range(20_000)],
    )
    store.commit(with_version_columns(notes), INITIAL_LOAD)

    # Corrupt every file that does not contain note 5, leaving only its Parquet footer readable.
    other_files = [
        path
        for path in tmp_path.rglob("*.parquet")
        if 5 not in pq.read_table(path)["note_id"].to_pylist()
    ]
    assert len(other_files) >= 4
    for path in other_files:
        content = path.read_bytes()
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        path.write_bytes(
            content[:4] + bytes(len(content) - footer_size - 4) + content[-footer_size:]
        )
        path.with_name(f".{path.name}.crc").unlink()
    events = table(
        spark,
        "note_updates",
        [make_change_event(1, make_note(5, 1, "2024-01-01", "new"), "2025-01-01")],
    )
    assert merges.merge_feed(store, events).count() == 1
    assert collect_rows(
        store.read(within=build_pruning_predicate(events, store.key)), "note_id", "body"
    ) == [(5, "new")]


def test_pruning_predicate_selects_key_ranges_for_any_batch_size(spark):
    keys = spark.range(1_200_000).selectExpr(
        "id % 10 + id % 2 * 5000 AS id", "DATE'2024-02-29' AS day"
    )
    target_df = spark.range(10_000).selectExpr(
        "id", "explode(array(DATE'2024-02-29', DATE'2024-03-01')) AS day"
    )
    matched_df = target_df.where(build_pruning_predicate(keys, ["id", "day"]))
    assert_same_rows(
        collect_rows(matched_df, "id"), [(n + n % 2 * 5000,) for n in range(10)]
    )
    assert target_df.where(
        build_pruning_predicate(keys.limit(0), ["id", "day"])
    ).isEmpty()
    extreme_keys = spark.range(200).selectExpr(
        f"explode(array(xxhash64(id), {2**63 - 1} - id, NULL)) AS id"
    )
    assert (
        extreme_keys.where(build_pruning_predicate(extreme_keys, ["id"])).count() == 400
    )


def test_rerun_does_not_append_to_version_log(spark, tmp_path):
    changes = [make_change_event(1, make_issue(1, state="closed"), "2025-01-01")] * 2
    source = write_tables(
        tmp_path / "in", issues=[make_issue(1)], issue_updates=changes
    )
    for _ in range(2):
        assert issue_history(spark, source, str(tmp_path)).count() == 2
        assert spark.read.parquet(f"{tmp_path}/issue_versions/*").count() == 2


def test_batch_commit_is_idempotent_and_atomic(spark, tmp_path):
    store = BatchTable(spark, str(tmp_path), struct_type(id=LONG))
    store.commit(spark.range(1), 0)
    assert collect_rows(store.commit(spark.range(5), 0)) == [(0,)]
    writer_without_marker = spark.range(7).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer_without_marker.parquet(f"{tmp_path}/batch-000000001-stopped")
    assert (collect_rows(store.read()), store.next_batch()) == ([(0,)], 1)
    store.commit(spark.range(1, 2), 1)
    assert sorted(collect_rows(store.read())) == [(0,), (1,)]


def test_only_newer_version_restores_deleted_issue(spark, tmp_path):
    store = merges.issue_store(spark, str(tmp_path))
    store.commit(
        with_version_columns(table(spark, "issues", [make_issue(1)])), INITIAL_LOAD
    )

    def merge(*events):
        applied_changes = merges.merge_feed(
            store, table(spark, "issue_updates", events)
        )
        return applied_changes.count(), collect_rows(
            merges.read_active_rows(store), "title"
        )

    deletion = make_change_event(5, make_issue(1), "2025-02-01", deleted=True)
    assert merge(deletion, deletion) == (1, [])
    assert merge(
        deletion, make_change_event(9, make_issue(1, title="Late"), "2025-01-01")
    ) == (0, [])
    assert merge(
        make_change_event(6, make_issue(1, title="Restored"), "2025-02-01")
    ) == (1, [("Restored",)])


def test_failed_merge_can_be_retried(spark, tmp_path):
    store = merges.note_store(spark, str(tmp_path))
    store.commit(
        with_version_columns(
            table(spark, "notes", [make_note(1, 1, "2024-01-01", "old")])
        ),
        INITIAL_LOAD,
    )
    events = table(
        spark,
        "note_updates",
        [make_change_event(1, make_note(1, 1, "2024-01-01", "new"), "2020-01-01")],
    )
    with pytest.raises(Exception, match="stopped"):
        merges.merge_feed(
            store,
            events.selectExpr(
                "* EXCEPT (body)", "body || raise_error('stopped') AS body"
            ),
        )
    assert collect_rows(merges.read_active_rows(store), "body") == [("old",)]
    merges.merge_feed(store, events)
    assert collect_rows(merges.read_active_rows(store), "body") == [("new",)]


def test_split_feed_preserves_all_events(spark, hostile_data):
    feed = read_table(spark, hostile_data, "note_updates")
    batches = [collect_rows(batch, "event_id") for batch in split_feed(feed, 4)]
    assert len(batches) == 4 and all(batches)
    assert sorted(sum(batches, [])) == sorted(collect_rows(feed, "event_id"))


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    spark, hostile_data, tmp_path
):
    assert ledger_incremental_refresh(spark, hostile_data, str(tmp_path)).count() > 0
    assert ledger_incremental_refresh(spark, hostile_data, str(tmp_path)).count() == 0
    rebuild_sql = f"""WITH new_issues AS ({render_plain_sql("merged_issues")}), new_notes AS ({render_plain_sql("merged_notes")})
        FROM (WITH issues AS (FROM new_issues), notes AS (FROM new_notes) FROM ({render_plain_sql("ledger_build")}))"""
    assert_same_rows(
        collect_rows(merges.ledger_store(spark, str(tmp_path)).read()),
        run_sql(hostile_data, rebuild_sql)[1],
    )


def test_refresh_rebuilds_only_affected_issues(spark, example, tmp_path):
    issues, notes = example
    ledger = merges.ledger_store(spark, str(tmp_path))
    ledger.commit(build_ledger(issues, notes.where("iid != 4")), INITIAL_LOAD)
    deleted_reset = table(
        spark,
        "note_updates",
        [
            make_change_event(
                1, make_note(202, 2, "2022-01-04 09:00", None), "2025-01-01", True
            )
        ],
    )
    changes = merges.refresh_ledger(
        ledger, issues, notes, table(spark, "issue_updates", []), deleted_reset
    )
    assert_same_rows(
        collect_rows(
            changes, "iid", "note_id", "change", "old_time_spent", "new_time_spent"
        ),
        [
            (2, None, "update", 0, None),
            (2, 201, "update", 0, 10_800),
            (2, 202, "delete", 0, None),
        ],
    )


def test_late_versions_split_and_merge_existing_validity_intervals(spark, tmp_path):
    def apply_versions(*versions):
        events = [
            make_change_event(event_id, make_issue(1, state=state), day)
            for event_id, day, state in versions
        ]
        history = merges.extend_history(
            table(spark, "issue_updates", events), str(tmp_path)
        )
        return sorted(collect_rows(history, "valid_from", "valid_to", "state"))

    january = "2025-01-01"
    february = "2025-02-01"
    march = "2025-03-01"
    assert apply_versions((1, january, "opened"), (2, march, "opened")) == [
        (parse_timestamp(january), None, "opened")
    ]
    assert apply_versions((3, february, "closed")) == [
        (parse_timestamp(january), parse_timestamp(february), "opened"),
        (parse_timestamp(february), parse_timestamp(march), "closed"),
        (parse_timestamp(march), None, "opened"),
    ]
    assert apply_versions((4, february, "opened")) == [
        (parse_timestamp(january), None, "opened")
    ]
