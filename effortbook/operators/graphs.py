"""Iterative graph algorithms built on joins and aggregates. Each iteration is materialized in the shared folder."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from effortbook.functions.sql import exprs
from effortbook.operators.joins import lookup, union_by_name
from effortbook.workspace import write_through


def _find_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node `one` a `leader`: the node with the smallest hash within two hops."""
    hashed_nodes = ", ".join(
        f"struct(xxhash64({seed}, {col}) AS hash, {col} AS node)"
        for col in ("one", "other")
    )
    one_hop_min = edges.groupBy("one").agg(
        expr(f"min(least({hashed_nodes})) AS nearby")
    )
    candidates = lookup(edges, one_hop_min, ["one"], "left")
    return candidates.groupBy(expr("other AS one")).agg(
        expr("min(nearby).node AS leader")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the (`one`, `other`) edges with a representative of its `component`, ignoring self-loops.

    Each iteration merges every node into its leader and remaps the edges to the leaders. With a new hash
    seed per iteration, the graph shrinks by a constant factor regardless of its topology. This is the local
    contraction of Łącki, Mirrokni and Włodarczyk, "Connected components at scale via local contractions".
    """
    both_directions = "stack(2, one, other, other, one) AS (one, other)"
    edges = write_through(edges.where("one != other").selectExpr(both_directions))
    mappings = []
    while not edges.isEmpty():
        leaders = write_through(_find_leaders(edges, seed=len(mappings)))
        mappings.append(leaders.selectExpr("one AS node", "leader AS component"))
        for _endpoint in ("one", "other"):
            edges = lookup(edges, leaders, ["one"], "left").selectExpr(
                "other AS one", "leader AS other"
            )
        edges = write_through(edges.where("one != other").distinct())

    components = (
        mappings.pop()
        if mappings
        else edges.selectExpr("one AS node", "other AS component")
    )
    for mapping in reversed(mappings):
        final_labels = components.selectExpr("node AS component", "component AS final")
        resolved = lookup(mapping, final_labels, ["component"], "left")
        components = resolved.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def find_chain_roots(pointers: DataFrame) -> DataFrame:
    """Find the `root` of each `node` with one `target`: the end of its chain, or the smallest node of its cycle.

    Uses pointer jumping: each iteration doubles the distance to `target` and tracks the smallest node
    visited in `least`. Two consecutive path segments with the same minimum mean a full cycle was traversed.
    """
    paths = write_through(
        pointers.selectExpr(
            "node", "target", "target AS least", "IF(false, node, NULL) AS root"
        )
    )
    while not paths.where("root IS NULL").isEmpty():
        next_segments = paths.selectExpr(
            "node AS target", "struct(target, least, root) AS onward"
        )
        doubled = lookup(
            paths.where("root IS NULL"), next_segments, ["target"], "left"
        ).selectExpr(
            "node",
            "onward.target AS target",
            "least(least, onward.least) AS least",
            "CASE WHEN onward IS NULL THEN target WHEN onward.least = least THEN least ELSE onward.root END AS root",
        )
        paths = write_through(paths.where("root IS NOT NULL").unionByName(doubled))
    return paths.selectExpr("node", "root")


def _chebyshev_weights(low: float, high: float) -> Iterator[tuple[float, float]]:
    """Yield each iteration's weights for the previous step and the residual, for eigenvalues in [`low`, `high`]."""
    centre = (high + low) / 2
    radius = (high - low) / 2
    yield 0.0, 1 / centre
    ratio = radius / centre
    while True:
        previous_ratio = ratio
        ratio = 1 / (2 * centre / radius - ratio)
        yield previous_ratio * ratio, 2 * ratio / radius


def _with_residual(state: DataFrame, shares: DataFrame, damping: float) -> DataFrame:
    """Propagate scores to the hubs and back, and add each node's `residual` in the PageRank equation.

    A hub with a single edge returns its entire input to the same node. `own_part` covers this without a join.
    """
    shares = shares.where("share < 1")
    outgoing = lookup(
        shares,
        state.selectExpr("node", "score / node_weight AS per_weight"),
        ["node"],
        "left",
    )
    hub_totals = outgoing.groupBy("hub").agg(
        expr("sum(per_weight * weight) AS gathered")
    )
    incoming = lookup(shares, hub_totals, ["hub"], "left").selectExpr(
        "node", "share * gathered AS returned"
    )
    state_columns = (
        f"max({name}) AS {name}" for name in state.columns if name != "node"
    )
    hub_contribution = "max(own_part * score) + coalesce(sum(returned), 0)"
    residual = f"max(inflow - score) + {damping**2}D * ({hub_contribution}) AS residual"
    return (
        union_by_name(state, incoming)
        .groupBy("node")
        .agg(*exprs(*state_columns, residual))
    )


def bipartite_pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each node's weighted PageRank `score` and `degree` from (`node`, `hub`, `weight`) edges.

    Edges are undirected, and scores average 1 over nodes and hubs together. Eliminating the hubs leaves
    score = inflow + M score, where M propagates score from node to hub to node. Its eigenvalues lie in
    [0, damping²], so Chebyshev iteration needs a third as many passes as power iteration. M is
    non-negative, so a residual below `tolerance` times the inflow at every node guarantees that every
    score is within `tolerance` of the solution.
    """
    edges = write_through(edges)
    hub_weights = edges.groupBy("hub").agg(expr("sum(weight) AS hub_weight"))
    with_hub_weight = lookup(edges, hub_weights, ["hub"], "left")
    shares = write_through(
        with_hub_weight.selectExpr(
            "node", "hub", "weight", "weight / hub_weight AS share"
        )
    )
    inflow = f"(1 - {damping}D) * (1 + {damping}D * sum(share))"
    self_loop_share = "sum(IF(share < 1, 0, weight)) / sum(weight) AS own_part"
    state = (
        shares.groupBy("node")
        .agg(
            *exprs(
                "count(*) AS degree",
                "sum(weight) AS node_weight",
                self_loop_share,
                f"{inflow} AS inflow",
            )
        )
        .selectExpr("*", f"inflow / (1 - {damping**2}D) AS score", "0D AS step")
    )
    weights = _chebyshev_weights(1 - damping**2, 1)
    while True:
        residuals = write_through(_with_residual(state, shares, damping))
        if residuals.where(f"abs(residual) > {tolerance}D * inflow").isEmpty():
            return residuals.selectExpr("node", "degree", "score")
        momentum, gain = next(weights)
        step = f"{momentum}D * step + {gain}D * residual"
        state = residuals.selectExpr(
            "* EXCEPT (score, step, residual)",
            f"score + {step} AS score",
            f"{step} AS step",
        )
