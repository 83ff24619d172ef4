"""Compute the changes that a batch makes to a stored table, as input for `BatchTable.commit`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from effortbook.functions.sql import exprs, struct, wide_sum
from effortbook.operators.joins import build_key_set, get_latest_records, semi_join
from effortbook.operators.versions import VERSION_ORDER
from effortbook.schemas import REMOVED


def get_newer_versions(
    stored: DataFrame, events: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the latest event per key if it is new or supersedes the stored row, which is added as `replaced`.

    Deletions stay in the table as tombstones, so a late-arriving older event cannot restore a row.
    """
    columns = stored.columns
    existing = semi_join(stored, build_key_set(events, keys)).selectExpr(
        *keys, f"{struct(VERSION_ORDER)} AS to_beat", f"{struct(columns)} AS replaced"
    )
    candidates = existing.join(
        get_latest_records(events.selectExpr(*columns), keys, VERSION_ORDER),
        list(keys),
        "right",
    )
    return candidates.where(
        f"to_beat IS NULL OR {struct(VERSION_ORDER)} > to_beat"
    ).drop("to_beat")


def compute_changes(
    stored: DataFrame, desired: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the upserts and deletes that turn `stored` into `desired`, with the old values in `replaced`."""
    values = struct(name for name in stored.columns if name not in keys)
    old = stored.selectExpr(f"{struct(keys)} AS row_key", f"{values} AS replaced")
    new = desired.selectExpr(f"{struct(keys)} AS row_key", f"{values} AS wanted")
    changed = old.join(new, "row_key", "full").where("replaced IS DISTINCT FROM wanted")
    return changed.selectExpr(
        "row_key.*", "wanted.*", "replaced", f"wanted IS NULL AS {REMOVED}"
    )


def sum_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and aggregate every other column with `wide_sum`, treating null as 0."""
    sums = (f"{wide_sum(name)} AS {name}" for name in df.columns if name not in keys)
    return df.groupBy(*keys).agg(*exprs(*sums))


def apply_deltas(
    stored: DataFrame, deltas: DataFrame, keys: Sequence[str], empty: str = "false"
) -> DataFrame:
    """Apply signed `deltas` and return the affected totals, marking rows that match `empty` as removed.

    `stored` must hold the current totals for these keys. Filter a large table to the batch's keys first.
    """
    measures = [name for name in stored.columns if name not in keys]
    current = stored.selectExpr(*keys, f"{struct(measures)} AS present")
    updated = current.join(sum_by_key(deltas, keys), list(keys), "right").selectExpr(
        *keys, *(f"{name} + coalesce(present.{name}, 0) AS {name}" for name in measures)
    )
    return updated.withColumn(REMOVED, expr(empty))
