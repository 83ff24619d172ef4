"""Chosen Path similarity join (Christiani, Pagh and Sivertsen), adapted to return connected components.

Each tree node samples a few MinHash signature positions and routes its sets to child nodes keyed by
their tokens at those positions. A node samples 1 / threshold positions on average, so a pair at the
threshold shares one path in expectation while less similar pairs are separated. Small nodes are
compared exhaustively, and oversized nodes are split further.

Splitting cannot break up a large cluster of near-duplicates, so members of oversized nodes are first
compared with a pivot. If one component then dominates a node, the node is resolved by comparing only
the few members outside that component (the outliers) with the rest.

Each level loses some recall, so tree depth is capped at the planned depth. Sets in nodes that are still
oversized at that point fall back to an exact join that uses prefix filtering on their rarest elements.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr

from effortbook.functions.sql import exprs
from effortbook.llm.arrays import mix64
from effortbook.operators.graphs import connected_components
from effortbook.operators.joins import lookup, lookup_exploded, semi_join
from effortbook.workspace import write_through

SIGNATURE_TOKENS = 128

# Tree levels descended between shuffles. At this depth, unrelated sets collide once in 2 ** 48 paths.
_LEVELS_PER_ROUND = 3

# The tree count assumes that pairs take this many rounds to find. Nearly all need only one.
_ROUNDS_PLANNED = 2

# A set adds one extra unit of load to its node per this many elements.
_ELEMENTS_PER_MEMBER = 512


def compute_minhash_signatures(
    elements: np.ndarray, offsets: np.ndarray
) -> list[bytes]:
    """Return each set's MinHash signature: a two-byte hash of its minimum element under each permutation."""
    keys = (elements >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    non_empty = np.flatnonzero(np.diff(offsets))
    min_hashes = np.zeros((len(offsets) - 1, SIGNATURE_TOKENS), np.uint32)
    coeffs = mix64(np.arange(SIGNATURE_TOKENS)).astype(np.uint32) | np.uint32(1)
    min_hashes[non_empty] = np.column_stack(
        [np.minimum.reduceat(keys * coeff, offsets[non_empty]) for coeff in coeffs]
    )
    return [row.tobytes() for row in mix64(min_hashes).astype("<u2")]


def required_tree_count(threshold: float, recall: float) -> int:
    """Return the number of independent trees needed to find a pair at exactly `threshold` with probability `recall`.

    All trees use the same signature, so the probability is averaged over the pair's number of matching tokens.
    """
    matches = np.arange(SIGNATURE_TOKENS + 1)
    binomial_coeffs = np.array([math.comb(SIGNATURE_TOKENS, k) for k in matches], float)
    pmf = (
        binomial_coeffs
        * threshold**matches
        * (1 - threshold) ** (SIGNATURE_TOKENS - matches)
    )
    base_fan_out, p_extra_child = divmod(1 / threshold, 1)
    p_collision = np.ones(len(matches))
    for _ in range(_LEVELS_PER_ROUND * _ROUNDS_PLANNED):
        p_miss = 1 - p_collision * matches / SIGNATURE_TOKENS
        p_collision = 1 - p_miss**base_fan_out * (
            1 - p_extra_child + p_extra_child * p_miss
        )
    return next(
        num_trees
        for num_trees in count(1)
        if pmf[1:] @ (1 - p_collision[1:]) ** num_trees <= 1 - recall
    )


def _num_splits(load_expr: str, max_load: int) -> str:
    return f"ceil({load_expr} / {max_load})"


def _with_node_totals(members: DataFrame) -> DataFrame:
    """Drop singleton nodes, and add each node's `node_load` and its minimum `set_id` as `leader`."""
    totals = exprs(
        "count(*) AS size", "sum(load) AS node_load", "min(set_id) AS leader"
    )
    return lookup_exploded(
        members,
        members.groupBy("node").agg(*totals).where("size > 1").drop("size"),
        ["node"],
    )


def as_fraction(threshold: float) -> Fraction:
    """Convert the threshold to a ratio of small integers, so that rounding error never affects a match."""
    return Fraction(threshold).limit_denominator(10_000)


def _build_prefix_nodes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign materialized sets to nodes by their `elements`, so every similar pair shares a node with an `anchor`.

    The overlap of two sets is at most either one's suffix length (`rest`) from their rarest common element,
    which bounds the size of a match (`reach`). The smaller set of a pair has `reach >= size`, so it is an anchor.
    Elements that occur in exactly the same sets, such as those of a copied passage, collapse into one node.
    """
    postings = sets.selectExpr("set_id", "load", "size", "explode(elements) AS node")
    stats = postings.groupBy("node").agg(
        *exprs("count(*) AS holders", "bit_xor(xxhash64(set_id)) AS team")
    )
    groups = (
        stats.where("holders > 1")
        .groupBy("holders", "team")
        .agg(*exprs("min(node) AS node", "count(*) AS width"))
    )
    suffix_length = F.sum("width").over(
        Window.partitionBy("set_id").orderBy(desc("holders"), "node")
    )
    max_match_size = f"rest * {threshold.numerator + threshold.denominator} DIV {threshold.numerator} - size AS reach"
    with_suffix = lookup_exploded(postings, groups, ["node"]).withColumn(
        "rest", suffix_length
    )
    prefixes = with_suffix.where(
        f"rest * {threshold.denominator} >= size * {threshold.numerator}"
    )
    prefixes = write_through(
        prefixes.selectExpr("node", "set_id", "load", "size", max_match_size)
    )
    anchors = (
        prefixes.where("reach >= size")
        .groupBy("node")
        .agg(F.min("size").alias("smallest"))
    )
    candidates = lookup(prefixes, anchors, ["node"]).where("reach >= smallest")
    return candidates.selectExpr("node", "set_id", "load", "reach >= size AS anchor")


@dataclass(frozen=True)
class ChosenPathJoin:
    """Similarity join at a given `threshold`. Tasks compare batches of about one to two times `node_size` sets.

    `compare` takes rows of `batch` and `set_id`, and returns edges from `one` to `other` with the same
    connectivity as all similar pairs within the batches. `with_elements` takes rows with a unique
    `set_id` and adds each set's `elements` array.
    """

    compare: Callable[[DataFrame], DataFrame]
    with_elements: Callable[[DataFrame], DataFrame]
    threshold: float
    recall: float
    node_size: int
    seed: int

    def _branch(self, members: DataFrame) -> DataFrame:
        """Route sets from their `node` to its descendants by `signature`, without a shuffle."""
        fan_out = f"CAST({1 / self.threshold}D + pmod(node, 65536) / 65536 AS INT)"
        token = f"substring(signature, 1 + 2 * pmod(hash(node, child), {SIGNATURE_TOKENS}), 2)"
        for _ in range(_LEVELS_PER_ROUND):
            children = members.withColumn(
                "child", expr(f"explode(sequence(1, {fan_out}))")
            )
            members = children.withColumn(
                "node", expr(f"xxhash64(node, child, {token})")
            )
        return members.select("node", "set_id", "load")

    def _leaf_batches(self, leaves: DataFrame) -> DataFrame:
        """Batch leaves by leader where they fit in one task, since near-duplicates share dozens of leaves."""
        loads = (
            leaves.select("leader", "set_id", "load")
            .distinct()
            .groupBy("leader")
            .agg(F.sum("load").alias("sum"))
        )
        oversized = loads.where(f"sum > {2 * self.node_size}")
        batched = lookup(leaves, oversized, ["leader"], "left")
        return batched.selectExpr(
            "IF(sum IS NULL, leader, node) AS batch", "set_id"
        ).distinct()

    def _pivot_batches(self, oversized: DataFrame) -> DataFrame:
        """Assign each set in an oversized node to one small batch with its pivot, the minimum leader of its nodes."""
        members = oversized.groupBy("set_id", "load").agg(
            F.min("leader").alias("leader")
        )
        splits = members.groupBy("leader").agg(
            expr(f"{_num_splits('sum(load)', self.node_size // 4)} AS parts")
        )
        non_pivots = lookup(members, splits, ["leader"]).where("set_id != leader")
        return (
            non_pivots.selectExpr(
                "leader", "pmod(xxhash64(leader, set_id), parts) AS part", "set_id"
            )
            .union(
                splits.selectExpr(
                    "leader", "explode(sequence(0, parts - 1))", "leader AS set_id"
                )
            )
            .selectExpr("xxhash64(leader, part) AS batch", "set_id")
        )

    def _with_crowds(self, oversized: DataFrame, components: DataFrame) -> DataFrame:
        """Add each node's largest component (`crowd`), an outlier flag (`outside`) and whether outliers are `few`."""
        joined = lookup(oversized, components, ["set_id"], "left").withColumn(
            "own", coalesce("component", "set_id")
        )
        component_loads = joined.groupBy("node", "own").agg(
            F.sum("load").alias("share")
        )
        largest_components = component_loads.groupBy("node").agg(
            *exprs(
                "max(struct(share, own)).own AS crowd",
                f"sum(share) - max(share) <= {self.node_size} AS few",
            )
        )
        annotated = lookup(joined, largest_components, ["node"])
        return annotated.selectExpr(
            *oversized.columns, "crowd", "few", "own != crowd AS outside"
        )

    def _outsider_batches(self, resolved: DataFrame) -> DataFrame:
        """Build batches that pair each block of a dominant component with each block of its nodes' outliers."""
        members = resolved.select("crowd", "outside", "set_id", "load").distinct()
        outer, inner = (
            _num_splits(f"sum(IF({side}, load, 0))", self.node_size)
            for side in ("outside", "NOT outside")
        )
        blocks = (
            members.groupBy("crowd")
            .agg(*exprs(f"{outer} AS outers", f"{inner} AS inners"))
            .where("outers > 0")
        )
        paired = lookup(members, blocks, ["crowd"]).selectExpr(
            "*",
            "pmod(xxhash64(set_id), IF(outside, outers, inners)) AS own",
            "explode(sequence(0L, IF(outside, inners, outers) - 1)) AS met",
        )
        return paired.selectExpr(
            "xxhash64(crowd, IF(outside, array(own, met), array(met, own))) AS batch",
            "set_id",
        )

    def _anchor_batches(self, oversized: DataFrame) -> DataFrame:
        """Build two-block batches covering every pair in a node that includes an anchor and an outlier."""
        members = oversized.groupBy("crowd", "outside", "set_id", "load").agg(
            F.max("anchor").alias("anchor")
        )
        keys = ["crowd", "outside", "anchor"]
        splits = write_through(
            members.groupBy(*keys).agg(
                expr(f"{_num_splits('sum(load)', self.node_size)} AS parts")
            )
        )
        partners = splits.groupBy("crowd").agg(
            expr("collect_list(struct(outside, anchor, parts)) AS partners")
        )
        assigned = lookup(members, splits.join(partners, "crowd"), keys).selectExpr(
            "*",
            "struct(outside, anchor, pmod(xxhash64(set_id), parts) AS part) AS own",
            "explode(partners) AS other",
        )
        candidates = assigned.where(
            "(outside OR other.outside) AND (anchor OR other.anchor)"
        )
        paired = candidates.selectExpr(
            "*", "explode(sequence(0L, other.parts - 1)) AS part"
        )
        block_pair = "sort_array(array(own, struct(other.outside AS outside, other.anchor AS anchor, part)))"
        return paired.selectExpr(f"xxhash64(crowd, {block_pair}) AS batch", "set_id")

    def components(self, sets: DataFrame) -> DataFrame:
        """Return each matched set's `component`, given a materialized table of `set_id`, `size` and `signature`."""
        load_expr = (
            f"least(1 + size DIV {_ELEMENTS_PER_MEMBER}, {self.node_size // 2}) AS load"
        )
        trees = range(required_tree_count(self.threshold, self.recall))
        roots = ", ".join(f"xxhash64({self.seed}, {tree})" for tree in trees)
        members = sets.selectExpr(
            "set_id", "signature", load_expr, f"explode(array({roots})) AS node"
        )
        leaves, batches, known_edges = [], [], []

        def compute_components(*new_batches: DataFrame) -> DataFrame:
            edges = reduce(
                DataFrame.union,
                [self.compare(reduce(DataFrame.union, new_batches)), *known_edges],
            )
            return write_through(
                connected_components(edges).withColumnRenamed("node", "set_id")
            )

        for rounds_left in reversed(range(_ROUNDS_PLANNED)):
            members = write_through(_with_node_totals(self._branch(members)))
            leaves.append(
                members.where(f"node_load <= {self.node_size}").select(
                    "node", "leader", "set_id", "load"
                )
            )
            oversized = members.where(f"node_load > {self.node_size}")
            if oversized.isEmpty():
                break
            known_edges = [compute_components(self._pivot_batches(oversized))]
            oversized = write_through(self._with_crowds(oversized, *known_edges))
            batches.append(self._outsider_batches(oversized.where("few")))
            leaves.append(
                oversized.where("few AND outside").select(
                    "node", "leader", "set_id", "load"
                )
            )
            if oversized.where("NOT few").isEmpty():
                break
            members = oversized.where("NOT few")
            if rounds_left:
                members = lookup(
                    members, sets.select("set_id", "signature"), ["set_id"]
                )
        else:
            unresolved = semi_join(
                sets.selectExpr("set_id", "size", load_expr),
                members.select("set_id").distinct(),
            )
            members = _build_prefix_nodes(
                write_through(self.with_elements(unresolved)),
                as_fraction(self.threshold),
            )
            members = write_through(_with_node_totals(members))
            leaves.append(
                members.where(f"node_load <= {self.node_size}").select(
                    "node", "leader", "set_id", "load"
                )
            )
            oversized = members.where(f"node_load > {self.node_size}")
            if not oversized.isEmpty():
                known_edges = [compute_components(self._pivot_batches(oversized))]
                batches.append(
                    self._anchor_batches(
                        write_through(self._with_crowds(oversized, *known_edges))
                    )
                )
        return compute_components(
            self._leaf_batches(reduce(DataFrame.union, leaves)), *batches
        )
