"""Test that jobs scale to a cluster: skew handling, predicate pushdown and column pruning."""

import itertools
import random
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pytest

from effortbook.analytics.impact import rank_projects_by_savings, reported_projects
from effortbook.operators import joins
from effortbook.operators.joins import (
    salted_issue_join,
    build_key_set,
    lookup,
    semi_join,
)
from effortbook.operators.ledger import build_ledger
from effortbook.operators.notes import compact_notes, deduplicate_notes
from effortbook.operators.ordered import OrderedGroups, as_of_join
from effortbook.operators.snapshot import nest_projects
from effortbook.operators.trackers import filter_by_tracker
from effortbook.queries.catalogue import QUERIES
from effortbook.schemas import ISSUE_KEY
from effortbook.sources.tables import read_tracker_data
from effortbook.workspace import get_checkpoint_dir
from tests.support import assert_same_rows, get_physical_plan, collect_rows, settings

pytestmark = pytest.mark.usefixtures("cluster_like")

NOTE_COUNT = 300_000


@pytest.fixture
def skewed_notes(spark):
    """Return skewed note keys, with a third of the rows belonging to one issue."""
    iid_expr = "IF(id % 3 = 0, 0, id DIV 20) AS iid"
    return spark.range(NOTE_COUNT, numPartitions=8).selectExpr(
        "id AS note_id", "id DIV 1000000 AS project_id", iid_expr
    )


def get_file_scans(df, table_name):
    return [
        line
        for line in get_physical_plan(df).splitlines()
        if "FileScan" in line and f"/{table_name}.parquet" in line
    ]


def get_max_partition_rows(df):
    return max(
        count
        for _, count in collect_rows(
            df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    )


def test_salted_join_spreads_hot_key_across_partitions_without_aqe(spark, skewed_notes):
    counts_per_issue = skewed_notes.where("iid != 7").groupBy(*ISSUE_KEY).count()
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "20"},
    ):
        salted = salted_issue_join(skewed_notes, counts_per_issue, skewed_notes)
        unsalted = skewed_notes.join(counts_per_issue, ISSUE_KEY)
        assert get_max_partition_rows(unsalted) > NOTE_COUNT / 3
        assert get_max_partition_rows(salted) < NOTE_COUNT / 10
        checksum_exprs = ["count(*)", "bit_xor(xxhash64(note_id, iid, count))"]
        assert collect_rows(salted, *checksum_exprs) == collect_rows(
            unsalted, *checksum_exprs
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_between_aggregations_uses_aqe_skew_join(spark, skewed_notes, how):
    def get_executed_plan(join_fn):
        counts_per_issue = skewed_notes.groupBy(*ISSUE_KEY).count()
        result = (
            join_fn(skewed_notes, counts_per_issue, ISSUE_KEY, how)
            .groupBy(*ISSUE_KEY)
            .max()
        )
        result.collect()
        return get_physical_plan(result)

    scaled_down_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with settings(spark, scaled_down_conf):
        assert "skew=true" in get_executed_plan(lookup)
        assert "skew=true" not in get_executed_plan(
            lambda facts, *args: facts.join(*args)
        )


def test_semi_join_broadcasts_keys_only_up_to_threshold(skewed_notes, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 100)
    for key_count, expect_broadcast in ((100, True), (101, False)):
        matched_notes = semi_join(
            skewed_notes,
            build_key_set(skewed_notes.where(f"note_id < {key_count}"), ["note_id"]),
        )
        assert ("Broadcast" in get_physical_plan(matched_notes)) == expect_broadcast
        assert matched_notes.count() == key_count


def test_ordered_scan_handles_groups_spanning_partitions(spark):
    rng = random.Random(2)
    keys = [None] * 20 + ["hot"] * 30 + [f"key {n}" for n in range(40)]
    rows = [
        {
            "key": rng.choice(keys),
            "place": position,
            "value": rng.randint(-9, 9) if rng.random() < 0.02 else None,
        }
        for position in range(6000)
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "60"}):
        groups = OrderedGroups.of(
            spark.createDataFrame(pa.Table.from_pylist(rows)), ["key"], ["place"]
        )
    assert get_max_partition_rows(groups.sliced) < 300

    expected = []
    for key in set(keys):
        group_rows = [row for row in rows if row["key"] == key]
        values = [row["value"] for row in group_rows]
        running_totals = list(itertools.accumulate(value or 0 for value in values))
        for index, row in enumerate(group_rows):
            previous_value = next(
                (value for value in reversed(values[:index]) if value is not None), None
            )
            next_value = next(
                (value for value in values[index + 1 :] if value is not None), None
            )
            expected.append(
                (
                    *row.values(),
                    running_totals[index],
                    len(group_rows),
                    previous_value,
                    next_value,
                )
            )
    scanned = groups.scan(
        {"running": "value"}, {"peers": "1"}, {"before": "value"}, {"after": "value"}
    )
    assert_same_rows(collect_rows(scanned.rows), expected)


def test_as_of_join_handles_single_hot_key(spark):
    events = spark.range(-5, 100_000).selectExpr(
        "1 AS key", "id AS time", "id AS event"
    )
    changes = spark.range(0, 100_000, 10).selectExpr(
        "1 AS key", "id AS time", "id AS since"
    )
    age_counts = Counter(
        collect_rows(
            as_of_join(events, changes, ["key"], "time", "since"), "time - since"
        )
    )
    assert age_counts == {(None,): 5, **{(age,): 10_000 for age in range(10)}}


def test_tracker_filter_is_pushed_down_to_every_scan(spark, sample_data):
    ledger = build_ledger(
        *(filter_by_tracker(df, 7) for df in read_tracker_data(spark, sample_data))
    )
    scans = get_file_scans(ledger, "issues") + get_file_scans(ledger, "notes")
    assert scans and all("EqualTo(project_id,7)" in scan for scan in scans)


def test_report_prunes_unused_ledger_columns(spark, sample_data):
    report = QUERIES["time_per_unit"](spark, sample_data)
    assert not any(
        "description" in scan or "title" in scan
        for scan in get_file_scans(report, "issues")
    )
    assert not any("author" in scan for scan in get_file_scans(report, "notes"))
    assert any(
        "EqualTo(body,removed time spent)" in scan
        for scan in get_file_scans(report, "notes")
    )
    assert "timesaved" not in get_physical_plan(report)


def test_deduplication_avoids_sort_and_duplicate_detection_prunes_body(
    spark, sample_data
):
    assert "Sort" not in get_physical_plan(
        deduplicate_notes(read_tracker_data(spark, sample_data)[1], "note_id", "body")
    )
    detection_scans = [
        scan
        for scan in get_file_scans(
            QUERIES["time_per_unit"](spark, sample_data), "notes"
        )
        if "xxhash64" in scan
    ]
    assert detection_scans and not any("body" in scan for scan in detection_scans)


def test_timesheet_month_filter_is_pushed_down(spark, sample_data):
    scans = get_file_scans(
        QUERIES["timesheet_person_month"](spark, sample_data), "notes"
    )
    body_scans = [scan for scan in scans if "body" in scan]
    assert body_scans and all(
        "StringContains(body, at 2024-02-)" in scan for scan in body_scans
    )


def test_project_ranking_applies_partial_limit_before_shuffle(spark, sample_data):
    assert "10, Partial" in get_physical_plan(
        rank_projects_by_savings(
            reported_projects(*read_tracker_data(spark, sample_data)), 10
        )
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_compaction_shuffles_only_duplicate_notes(spark):
    ids = spark.range(5_000).union(spark.range(10)).union(spark.range(5))
    author_expr = "named_struct('name', 'Ann', 'username', 'ann') AS author"
    note_exprs = ["TIMESTAMP_NTZ '2024-01-01' AS created_at", "string(id) AS body"]
    compacted_notes = compact_notes(
        ids.selectExpr(
            "id AS note_id",
            "1L AS project_id",
            "id % 9 AS iid",
            author_expr,
            *note_exprs,
        )
    )
    copy_counts = sorted((row.note_id, row.copies) for row in compacted_notes.collect())
    assert copy_counts == [(n, 1 + (n < 10) + (n < 5)) for n in range(5_000)]
    stages = (
        compacted_notes._jdf.queryExecution()
        .executedPlan()
        .executedPlan()
        .plan()
        .collectLeaves()
    )
    stages = [stages.apply(n) for n in range(stages.size())]
    shuffles = [
        stage.shuffle() for stage in stages if stage.nodeName() == "ShuffleQueryStage"
    ]
    assert (
        10
        <= sum(
            shuffle.metrics().apply("shuffleRecordsWritten").value()
            for shuffle in shuffles
        )
        < 50
    )


def test_first_project_pages_are_not_shuffled_after_aggregation(example):
    plan_lines = get_physical_plan(nest_projects(*example)).splitlines()
    aggregate_index = next(
        n for n, line in enumerate(plan_lines) if "functions=[collect_list" in line
    )
    assert "Exchange" not in plan_lines[aggregate_index - 1]
