"""Distribute exact per-source block quotas across equal-sized shards, emulating a global random shuffle.

Shards are the leaves of a binary tree. Each node tracks a slot range per source, and its left child receives a
multivariate hypergeometric sample of those slots. Blocks are exploded into rows only after shard assignment.

Each node stores its sources in an array, so sources are grouped into bands of bounded size, with one tree per band.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from effortbook.functions.sql import exprs
from effortbook.llm.frames import let
from effortbook.operators.ordered import OrderedGroups

_SHARES_SCHEMA = (
    "array<struct<source_no: long, quota: long, first: long, blocks: long>>"
)

_SOURCES_PER_BAND = 256

# Number of tree levels between repartitions.
_LEVELS_PER_STAGE = 7

# A prime larger than any quota, so multiplying by it modulo the quota permutes the slots.
_STRIDE = 2**61 - 1


def hypergeometric(population: str, successes: str, draws: str, seed: str) -> str:
    """Return a SQL expression that samples Hypergeometric(`population`, `successes`, `draws`) using `seed`.

    Log-weights are computed by recurrence, and an outcome is selected with the Gumbel-max trick.
    Outcomes too far from the mean to be selected under any noise value are skipped.
    """
    log_ratio = f"ln(({successes} - x + 1) / x * ({draws} - x + 1) / ({population} - {successes} - {draws} + x))"
    gumbel_noise = f"-ln(-ln((pmod(xxhash64({seed}, x), {2**52}) + 0.5D) / {2**52}))"
    step = let(
        "named_struct('weight', weight, 'best', greatest(walk.best, named_struct('bid', weight + noise, 'x', x)))",
        weight=f"IF(x = fewest, 0D, walk.weight + {log_ratio})",
        noise=gumbel_noise,
    )
    initial_state = "named_struct('weight', 0D, 'best', named_struct('bid', double('-inf'), 'x', 0L))"
    return let(
        f"aggregate(sequence(fewest, most), {initial_state}, (walk, x) -> {step}).best.x",
        mean=f"{draws} / {population} * {successes}",
        reach="10 * sqrt(mean) + 30",
        fewest=f"greatest(0, {draws} + {successes} - {population}, floor(mean - reach))",
        most=f"least({draws}, {successes}, ceil(mean + reach))",
    )


def _split_nodes(nodes: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Split each node's shard range [`low`, `high`) into two children. A single-shard node becomes its own right child.

    Global block positions map to shards round-robin, and each `band` covers positions [`start`, `stop`).
    """

    def build_capacity_expr(low: str, high: str) -> str:
        stop, start = (
            f"({position} DIV {num_shards} * ({high} - {low}) + least(greatest({position} % {num_shards}, {low}), {high}))"
            for position in ("band.stop", "band.start")
        )
        return f"{stop} - {start}"

    def build_child_expr(low: str, high: str, first_slot: str, num_blocks: str) -> str:
        allocation = f"named_struct('source_no', share.source_no, 'quota', share.quota, 'first', {first_slot}, 'blocks', {num_blocks})"
        allocations = f"filter(zip_with(shares, drawn, (share, taken) -> {allocation}), share -> share.blocks > 0)"
        return f"named_struct('low', {low}, 'high', {high}, 'shares', {allocations})"

    # Sample each source in turn, conditional on the remaining population and capacity.
    step = let(
        "named_struct('all', urn.all - share.blocks, 'open', urn.open - taken, 'drawn', urn.drawn || array(taken))",
        taken=hypergeometric(
            "urn.all", "share.blocks", "urn.open", f"{seed}, low, high, share.source_no"
        ),
    )
    capacities = f"'all', {build_capacity_expr('low', 'high')}, 'open', {build_capacity_expr('low', 'middle')}"
    sample = f"aggregate(shares, named_struct({capacities}, 'drawn', CAST(array() AS array<long>)), (urn, share) -> {step})"
    left = build_child_expr("low", "middle", "share.first", "taken")
    right = build_child_expr(
        "middle", "high", "share.first + taken", "share.blocks - taken"
    )
    children = let(
        f"array({left}, {right})", middle="(low + high) DIV 2", drawn=f"{sample}.drawn"
    )
    return nodes.selectExpr("band", f"inline({children})").where("size(shares) > 0")


def _build_root_nodes(quotas: DataFrame, num_shards: int) -> DataFrame:
    """Build one root node per band, covering all shards and all blocks of the band's sources."""
    allocations = f"CAST(array_sort(collect_list(struct(source_no, blocks AS quota, 0, blocks))) AS {_SHARES_SCHEMA}) AS shares"
    bands = (
        quotas.where("blocks > 0")
        .groupBy(expr(f"source_no DIV {_SOURCES_PER_BAND} AS band_no"))
        .agg(*exprs(allocations, "sum(blocks) AS blocks"))
    )
    bands_with_offsets = (
        OrderedGroups.of(bands, [], ["band_no"]).scan(totals={"stop": "blocks"}).rows
    )
    band_range = "struct(stop - blocks AS start, stop) AS band"
    return bands_with_offsets.selectExpr(
        band_range, "0L AS low", f"{num_shards}L AS high", "shares"
    )


def assign_blocks_to_shards(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Assign a `shard` to every `block`, given `quotas` with the number of `blocks` per `source_no`.

    Shard sizes differ by at most one block.
    """
    nodes = _build_root_nodes(quotas, num_shards)
    for level in range((num_shards - 1).bit_length()):
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                nodes.sparkSession.sparkContext.defaultParallelism, "band", "low"
            )
        nodes = _split_nodes(nodes, num_shards, seed)
    slots = nodes.selectExpr("low AS shard", "inline(shares)").selectExpr(
        "shard",
        "source_no",
        "quota",
        "explode(sequence(first, first + blocks - 1)) AS slot",
    )
    permuted_block = f"CAST(pmod(slot * {_STRIDE}BD + xxhash64({seed}, source_no), quota) AS long) AS block"
    return slots.selectExpr("source_no", permuted_block, "shard")
