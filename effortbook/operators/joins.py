"""Joins and aggregations that handle data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from effortbook.functions.sql import exprs, identifier, struct
from effortbook.schemas import ISSUE_KEY

# A key is a few ids or short names, so a broadcast of this size takes tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000

# A skewed issue is joined in shards of about this many notes. At most `MAX_SKEWED_ISSUES` are sharded, which
# bounds the broadcast size; any other issue holds less than 1 / `MAX_SKEWED_ISSUES` of the notes.
NOTES_PER_SHARD = 2_048
MAX_SKEWED_ISSUES = 10_000
_MAX_SHARDS = 100_000

# Skewed issues are detected by sampling one note in this many.
_SAMPLING_INTERVAL = 64

_MAX_PARTITIONS = 2**31 - 1


def _clear_output_partitioning(rows: DataFrame) -> DataFrame:
    """Hide the hash partitioning from the planner without changing the partitions."""
    return rows.coalesce(_MAX_PARTITIONS)


def lookup(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `facts` many-to-one to `dimension` in a way that lets Spark split a hot key.

    Adaptive query execution broadcasts a side that turns out to be small, and otherwise splits skewed
    partitions across tasks. It skips the split if the join shares its partitioning with an upstream
    or downstream aggregate, which is the usual case for per-issue work. Hiding the partitioning
    before and after the join moves no data and keeps the skew join optimization available.
    """
    return _clear_output_partitioning(
        facts.join(_clear_output_partitioning(dimension), list(keys), how)
    )


def lookup_exploded(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run `lookup` as a sort-merge join, for `facts` produced by `explode`.

    The planner ignores the rows that `explode` adds. It estimates the facts, and anything derived from
    them, as smaller than the source table, and would collect millions of rows on the driver to broadcast.
    """
    return lookup(facts.hint("merge"), dimension, keys)


def find_skewed_issues(notes: DataFrame) -> DataFrame:
    """Return the issues with too many notes for one shard, with their shard count in `_shards`.

    Only key columns are read. Notes are sampled by hash, so the result is deterministic. The
    estimate affects only how the work is distributed, never which rows are included.
    """
    sampled = notes.where(f"pmod(xxhash64(note_id), {_SAMPLING_INTERVAL}) = 0").groupBy(
        *ISSUE_KEY
    )
    shard_counts = sampled.agg(
        expr(
            f"least(count(*) * {_SAMPLING_INTERVAL} DIV {NOTES_PER_SHARD}, {_MAX_SHARDS}) AS _shards"
        )
    )
    return (
        shard_counts.where("_shards > 1")
        .orderBy(*exprs("-_shards", *ISSUE_KEY))
        .limit(MAX_SKEWED_ISSUES)
    )


def salted_issue_join(
    rows: DataFrame, dimension: DataFrame, notes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join `rows` derived from `notes` to a `dimension` with one row per issue, salting the skewed issues.

    A skewed issue's rows are hashed into shards by `note_id`, and its `dimension` row is replicated
    to each shard. The result matches an unsalted join. Use this when the rows cover a large share
    of the notes; for a few extracted lines, `lookup` is enough and avoids the counting pass.
    """
    skewed_issues = broadcast(find_skewed_issues(notes))
    salted = rows.join(skewed_issues, ISSUE_KEY, "left").selectExpr(
        "* EXCEPT (_shards)", "coalesce(pmod(hash(note_id), _shards), 0) AS _shard"
    )
    replicated = dimension.join(skewed_issues, ISSUE_KEY, "left").selectExpr(
        "* EXCEPT (_shards)",
        "explode(sequence(0L, coalesce(_shards, 1) - 1)) AS _shard",
    )
    return salted.join(replicated, [*ISSUE_KEY, "_shard"], how).drop("_shard")


def build_key_set(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the `keys` of materialized `rows` for `semi_join`, broadcasting them if their count is small enough."""
    key_rows = rows.select(*keys)
    return (
        broadcast(key_rows)
        if key_rows.count() <= MAX_BROADCAST_KEYS
        else key_rows.distinct()
    )


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the `rows` whose key occurs in `keys`, which must contain only the join key columns."""
    return lookup(rows, keys, keys.columns, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the `rows` whose key does not occur in `keys`."""
    return lookup(rows, keys, keys.columns, "left_anti")


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order`, using partial aggregation before the shuffle."""
    values = struct(identifier(name) for name in rows.columns if name not in keys)
    latest = rows.groupBy(*keys).agg(
        expr(f"max_by({values}, {struct(order)}) AS winner")
    )
    return latest.selectExpr(
        *(
            ("" if name in keys else "winner.") + identifier(name)
            for name in rows.columns
        )
    )


def union_by_name(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Union the inputs by column name, filling missing columns with null."""
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df
