"""A Parquet table that supports appends, upserts and deletes in numbered batches.

Each batch is a folder of changed rows, and is committed once Spark writes its success marker.
Write cost therefore scales with the change rather than the table, interrupted writes are invisible,
and a replayed batch ID is skipped. A table supports one writer at a time.

Files are sorted, and full snapshots are range-partitioned by key. A read can push down the key ranges
of a batch as a predicate, so Parquet skips the other files, row groups and pages.

Recent batches are periodically compacted into one folder. Only keyed tables are ever rewritten in
full, once their changes reach half the base size, so write amplification stays constant.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from effortbook.functions.sql import exprs, literal, struct
from effortbook.operators.joins import get_latest_records
from effortbook.schemas import BOOLEAN, LONG, REMOVED, struct_type
from effortbook.sources.releases import (
    list_committed_folders,
    writer_with_success_marker,
    new_attempt_folder,
)
from effortbook.sources.tables import empty_table

# The batch ID of a table's initial load.
INITIAL_LOAD = 0

_RANGES_PER_COLUMN = 32
_BUCKETS_PER_COLUMN = 4_096


def _bucket_range_predicate(column: str, buckets: Sequence[Row]) -> str:
    """Build a predicate that covers a column's `buckets` with a few ranges, excluding the widest gaps."""
    col_buckets = sorted(
        (row for row in buckets if row["_column"] == column),
        key=lambda row: row[column],
    )
    indices_by_gap = sorted(
        range(1, len(col_buckets)),
        key=lambda i: col_buckets[i]["_bucket"] - col_buckets[i - 1]["_bucket"],
    )
    split_points = sorted(
        {0, *indices_by_gap[1 - _RANGES_PER_COLUMN :], len(col_buckets)}
    )
    ranges = [
        (col_buckets[start][column].low, col_buckets[end - 1][column].high)
        for start, end in pairwise(split_points)
    ]
    return (
        " OR ".join(
            f"{column} BETWEEN {literal(low)} AND {literal(high)}"
            for low, high in ranges
        )
        or "false"
    )


def build_pruning_predicate(df: DataFrame, columns: Sequence[str]) -> str:
    """Build a pushdown predicate that matches at least the rows whose `columns` equal those of a row in `df`.

    The columns must be integers or dates. Each column's range is split into buckets, and only the minimum
    and maximum of each bucket are collected, regardless of the row count.
    """
    keys_df = df.select(*columns).dropna()
    numeric_exprs = {
        name: f"unix_date({name})" if dtype == "date" else name
        for name, dtype in keys_df.dtypes
    }
    ranges_df = keys_df.selectExpr(
        *(
            f"array(min({expr}), max({expr})) AS _{name}"
            for name, expr in numeric_exprs.items()
        )
    )
    bucket_map_args = ", ".join(
        f"{literal(name)}, width_bucket({expr}, _{name}[0], _{name}[1], {_BUCKETS_PER_COLUMN})"
        for name, expr in numeric_exprs.items()
    )
    bucketed_df = keys_df.crossJoin(broadcast(ranges_df)).selectExpr(
        "*", f"explode(map({bucket_map_args})) AS (_column, _bucket)"
    )
    bounds = exprs(
        *(
            f"struct(min({name}) AS low, max({name}) AS high) AS {name}"
            for name in columns
        )
    )
    buckets = bucketed_df.groupBy("_column", "_bucket").agg(*bounds).collect()
    return " AND ".join(
        f"({_bucket_range_predicate(name, buckets)})" for name in columns
    )


@dataclass(frozen=True)
class BatchTable:
    """A batch-versioned table at `path`. Rows are upserted by `key`, or appended if there is no key.

    Rows are stored sorted by `sorted_by`, which defaults to the key.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    compact_every: int = 30
    sorted_by: Sequence[str] = ()

    def _batches(self) -> dict[int, str]:
        return list_committed_folders(self.spark, self.path, "batch")

    def _copies(self) -> dict[int, str]:
        """Return the full snapshot folders, keyed by their exclusive end batch ID."""
        return list_committed_folders(self.spark, self.path, "full")

    def _runs(self) -> dict[int, str]:
        """Return the compacted runs of batches, keyed by their exclusive end batch ID. None includes the initial load."""
        return list_committed_folders(self.spark, self.path, "run")

    def _folders_before(self, end_id: float) -> list[str]:
        snapshots = {
            batch_id: folder
            for batch_id, folder in self._copies().items()
            if batch_id <= end_id
        }
        start_id = max(snapshots, default=0)
        runs = {
            batch_id: folder
            for batch_id, folder in self._runs().items()
            if start_id < batch_id <= end_id
        }
        deltas = {batch_id - 1: folder for batch_id, folder in runs.items()}
        for batch_id, folder in self._batches().items():
            is_compacted = (
                batch_id > INITIAL_LOAD
                and batch_id - batch_id % self.compact_every + self.compact_every
                in runs
            )
            if start_id <= batch_id < end_id and not is_compacted:
                deltas[batch_id] = folder
        return list(snapshots.values())[-1:] + [
            deltas[batch_id] for batch_id in sorted(deltas)
        ]

    def _load(self, *folders: str) -> DataFrame:
        return self.spark.read.schema(
            struct_type(self.schema, **{REMOVED: BOOLEAN}, _batch=LONG)
        ).parquet(*folders)

    def _store(self, df: DataFrame, kind: str, batch_id: int) -> str:
        folder = new_attempt_folder(self.path, kind, batch_id)
        sort_cols = self.sorted_by or self.key
        if sort_cols:
            is_large = kind != "batch" or batch_id == INITIAL_LOAD
            df = (
                df.repartitionByRange(*sort_cols) if is_large else df
            ).sortWithinPartitions(*sort_cols)
        last_batch_id = batch_id if kind == "batch" else batch_id - 1
        writer_with_success_marker(
            df.selectExpr("*", f"{last_batch_id:d}L AS _batch")
        ).parquet(folder)
        return folder

    def _compact(self, end_id: int) -> None:
        folders = self._folders_before(end_id)
        if len(folders) < 2 or end_id in self._copies() or end_id in self._runs():
            return
        start_id = max(end_id - self.compact_every, INITIAL_LOAD + 1)
        batch_folders = [
            folder
            for batch_id, folder in self._batches().items()
            if start_id <= batch_id < end_id
        ]
        if (
            self.key
            and 2 * self._load(*folders[1:]).count() >= self._load(folders[0]).count()
        ):
            self._store(self.read(before=end_id), "full", end_id)
        elif batch_folders:
            df = (
                get_latest_records(self._load(*batch_folders), self.key, ["_batch"])
                if self.key
                else self._load(*batch_folders)
            )
            self._store(df.drop("_batch"), "run", end_id)

    def next_batch(self) -> int:
        """Return the ID that follows the last committed batch."""
        return max(self._batches(), default=-1) + 1

    def read(self, before: float = float("inf"), within: str = "true") -> DataFrame:
        """Read the current table, or its state before a given batch. Only the deltas are deduplicated by key.

        `within` is a predicate from `build_pruning_predicate`. For a keyed table, it may reference only key columns.
        """
        folders = self._folders_before(before)
        if not folders:
            return empty_table(self.spark, self.schema)
        if self.key and len(folders) > 1:
            base_df = self._load(folders[0]).where(within)
            delta_df = self._load(*folders[1:]).where(within)
            changed_keys_df = delta_df.selectExpr(f"{struct(self.key)} AS changed_key")
            unchanged_df = base_df.join(
                changed_keys_df,
                F.expr(f"{struct(self.key)} = changed_key"),
                "left_anti",
            )
            df = unchanged_df.unionByName(
                get_latest_records(delta_df, self.key, ["_batch"])
                if len(folders) > 2
                else delta_df
            )
        else:
            df = self._load(*folders).where(within)
        return df.where(f"{REMOVED} IS NOT TRUE").drop(REMOVED, "_batch")

    def commit(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write `df` as a batch, unless that batch is already committed, and return the stored batch.

        `df` has the table's columns, at most one row per key, and optionally the `REMOVED` tombstone flag.
        Extra columns are stored with the batch but are not part of the table.
        """
        folder = self._batches().get(batch_id)
        if folder is None:
            if batch_id > INITIAL_LOAD and batch_id % self.compact_every == 0:
                self._compact(batch_id)
            folder = self._store(df, "batch", batch_id)
        return self.spark.read.schema(df.schema).parquet(folder)

    def superseded(self) -> list[str]:
        """List the folders a retention job can delete: those not needed by readers or to replay the last batch."""
        batches = self._batches()
        last_batch_id = max(batches, default=0)
        active_folders = {
            *self._folders_before(last_batch_id),
            *self._folders_before(float("inf")),
            batches.get(last_batch_id),
        }
        return sorted(
            {*self._copies().values(), *self._runs().values(), *batches.values()}
            - active_folders
        )
