"""Mix corpus sources to target weights and split the result into shuffled shards, entirely in Spark SQL.

Each source's documents are sorted in a seeded order and treated as one stream of words, repeated for
multiple epochs if needed, until the source's target is reached. The stream is split into blocks, the
blocks are assigned to shards, and each shard is shuffled independently.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, least

from effortbook.functions.sql import exprs, literal
from effortbook.llm.frames import temp_column_name
from effortbook.llm.shard_quotas import assign_blocks_to_shards
from effortbook.llm.words import WORD_PATTERN
from effortbook.operators.joins import lookup
from effortbook.operators.ordered import OrderedGroups
from effortbook.workspace import write_through

# Broadcast the sources table up to this many rows; above that, use a regular join.
_MAX_BROADCAST_SOURCES = 10_000

_KEY = "struct(doc_id, source, xxhash64(text) AS text_hash)"


@dataclass(frozen=True)
class MixConfig:
    """Settings for allocating `budget` times the corpus word count across sources in proportion to `weights`.

    Weights are either a mapping by source name, where unlisted sources get 0, or a sequence that is cycled
    over the sources in code point order, null last. Each source is capped at `max_epochs` times its size,
    and any shortfall is redistributed to the others by weight. Shards hold about `shard_words` words each,
    but at least `min_shards` are created if there are that many blocks of `block_words` words.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 3
    block_words: int = 8_192
    shard_words: int = 16_000_000
    min_shards: int = 64
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.budget) < 0
            or min(self.max_epochs, self.block_words) < 1
        ):
            raise ValueError(
                f"Need weights and a budget from 0 up, and epochs and blocks from 1 up, not {self}."
            )


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan that references documents by `key` and holds no text.

    `sources` has one row per `source`, with its `weight`, `source_size`, `target` and number of `blocks`.
    `documents` has each input row's `row` id, `key`, `size`, `source_size` and `target`.
    `copies` has each sampled copy of a `row`, with its `key`, `size`, `shard` and random in-shard sort key `place`.
    """

    sources: DataFrame
    documents: DataFrame
    copies: DataFrame
    shards: int


def _source_weight_expr(weights: Mapping[str | None, float] | Sequence[float]) -> str:
    if isinstance(weights, Mapping):
        cases = {
            "NULL" if name is None else literal(name): weight
            for name, weight in weights.items()
        }
        return f"CASE {' '.join(f'WHEN source <=> {name} THEN {weight}D' for name, weight in cases.items())} ELSE 0 END"
    return f"array({', '.join(f'{weight}D' for weight in weights)})[int(source_no % {len(weights)})]"


def _compute_source_targets(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute word targets by water-filling: all uncapped sources get the same number of words per unit of weight.

    Assuming that the k sources with the lowest cap-to-weight ratios are capped gives a candidate rate for
    each k. No candidate exceeds the true rate and one equals it, so the maximum is the solution.
    """
    totals = write_through(
        sizes.groupBy(col("key.source").alias("source")).agg(
            F.sum("size").alias("source_size")
        )
    )
    by_name = OrderedGroups.of(totals, [], ["source IS NULL", "source"]).scan(
        totals={"rank": "1"}
    )
    weighted = (
        by_name.rows.selectExpr("source", "source_size", "rank - 1 AS source_no")
        .selectExpr("*", f"{_source_weight_expr(config.weights)} AS weight")
        .selectExpr("*", f"IF(weight > 0, {config.max_epochs} * source_size, 0) AS cap")
    )
    by_cap_ratio = OrderedGroups.of(
        weighted, [], ["-try_divide(cap, weight)", "source_no"]
    )
    running_totals = by_cap_ratio.scan(
        totals={"open_weight": "weight", "open_caps": "cap"},
        overall={"words": "source_size", "caps": "cap"},
    )
    rate_expr = (
        f"try_divide({config.budget}D * words - (caps - open_caps), open_weight)"
    )
    rate = running_totals.rows.agg(expr(f"coalesce(max({rate_expr}), 0)")).first()[0]
    targets = by_cap_ratio.rows.withColumn(
        "target", least("cap", col("weight") * rate)
    ).drop("cap")
    return targets.selectExpr("*", f"ceil(target / {config.block_words}) AS blocks")


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan how often each row of `docs` is sampled and into which shards, from its `doc_id`, `source` and `text`.

    Documents are never split: a copy is included if its midpoint falls before the target. A source thus
    misses its target by at most half a document, and copy counts within a source differ by at most one.
    Null is treated as a separate source. A text that is null or has no words has size 0 and is never
    sampled. Duplicate rows count separately, and ids may be null. The plan depends only on the rows and
    the config, not on row order or partitioning. The number of sources is unlimited.
    """
    size_expr = (
        f"CAST(regexp_count(coalesce(text, ''), {WORD_PATTERN}) AS long) AS size"
    )
    sizes = write_through(
        docs.selectExpr(
            f"{_KEY} AS key", size_expr, "monotonically_increasing_id() AS row"
        )
    )
    sources = write_through(_compute_source_targets(sizes, config))
    source_count, blocks = sources.agg(
        *exprs("count(*)", "coalesce(sum(blocks), 0)")
    ).first()
    source_lookup = (
        broadcast(sources) if source_count <= _MAX_BROADCAST_SOURCES else sources
    )

    # Wrap the join key in a struct to make the join null-safe.
    keyed_sources = source_lookup.selectExpr("*", "struct(source) AS origin")
    documents = lookup(
        sizes.selectExpr("*", "struct(key.source AS source) AS origin"),
        keyed_sources,
        ["origin"],
    )

    non_empty = documents.where("size > 0").selectExpr(
        "row", "key", "size", "source_no"
    )
    sort_keys = [f"xxhash64({config.seed}, key)", "key", "row"]
    streams = (
        OrderedGroups.of(non_empty, ["source_no"], sort_keys)
        .scan(totals={"words_so_far": "size"})
        .rows
    )
    sampled = (
        lookup(streams, source_lookup, ["source_no"])
        .selectExpr("*", f"explode(sequence(0, {config.max_epochs - 1})) AS epoch")
        .selectExpr("*", "epoch * source_size + words_so_far - size / 2 AS middle")
        .where("middle < target")
        .selectExpr("*", f"floor(middle / {config.block_words}) AS block")
    )

    shards = max(
        math.ceil(blocks * config.block_words / config.shard_words),
        min(config.min_shards, blocks),
        1,
    )
    sharded = lookup(
        sampled,
        assign_blocks_to_shards(sources, shards, config.seed),
        ["source_no", "block"],
    )
    copies = sharded.selectExpr(
        "row",
        "key",
        "size",
        "shard",
        f"xxhash64({config.seed}, source_no, middle) AS place",
    )
    return MixPlan(
        sources,
        documents.select("row", "key", "size", "source_size", "target"),
        copies,
        shards,
    )


def mix_report(plan: MixPlan) -> DataFrame:
    """Return each input row's `doc_id`, `size`, `source_size`, `target` and sampled word count (`taken`)."""
    sampled_words = plan.copies.groupBy("row").agg(F.sum("size").alias("taken"))
    return plan.documents.join(sampled_words, "row", "left").selectExpr(
        "key.doc_id", "size", "source_size", "target", "coalesce(taken, 0) AS taken"
    )


def mix_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return each row of `docs` as many times as `plan` samples it. Partition n holds shard n, in shuffled order.

    All columns are preserved. Rows with the same id, source and text are treated as interchangeable.
    """
    key = temp_column_name()
    sort_key = temp_column_name()
    shard = temp_column_name()
    copies = plan.copies.selectExpr(
        f"key AS {key}", f"place AS {sort_key}", f"CAST(shard AS int) AS {shard}"
    )
    sampled = (
        docs.withColumn(key, expr(_KEY))
        .dropDuplicates([key])
        .hint("merge")
        .join(copies, key)
    )
    return (
        sampled.repartitionById(plan.shards, shard)
        .sortWithinPartitions(sort_key)
        .drop(key, sort_key, shard)
    )
