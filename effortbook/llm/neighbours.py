"""Approximate nearest neighbour search by inner product, using a distributed kd-tree over random projections.

The top of the tree is fitted on a sample, and its cells are the shards, each with its own local tree. A
query first searches its home cell. Those results bound the search radius, and the query is then routed
only to the other cells within that radius.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from effortbook.functions.sql import exprs
from effortbook.llm.arrays import lengths_to_offsets, concat_ranges
from effortbook.llm.chi_square import chi_square_quantile
from effortbook.llm.frames import with_computed_columns
from effortbook.llm.kd_tree import KdTree
from effortbook.llm.projected_search import Projection, ShardIndex
from effortbook.operators.joins import lookup
from effortbook.workspace import write_through

_QUERY_BATCH_SIZE = 512
_SAMPLE_ROWS_PER_CELL = 8
_ROUTED_COMPONENTS = 1 << 14

_SEARCH_RESULT_SCHEMA = pa.schema(
    {
        "query": pa.int64(),
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class VectorIndex:
    """Indexed `points`, sharded by `tree` cell and `part`. `cells` holds the number of `parts` in each `cell`."""

    points: DataFrame
    cells: DataFrame
    projection: Projection
    tree: KdTree
    shard_rows: int


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with an id and a positive, finite norm. Null, infinite and NaN components propagate to the norm."""
    norm_expr = "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * x))"
    with_norms = vectors.selectExpr(
        "CAST(vec_id AS long)", "embedding", f"{norm_expr} AS norm"
    )
    return with_norms.where("vec_id IS NOT NULL AND norm > 0 AND norm < double('inf')")


def _to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padding each row to `width`."""
    lengths = vectors.value_lengths().to_numpy()
    if lengths.max(initial=0) > width:
        raise ValueError(
            f"A query has {lengths.max()} components, but the index has only {width}."
        )
    matrix = np.zeros((len(vectors), width))
    matrix.put(
        concat_ranges(width * np.arange(len(vectors)), lengths),
        vectors.flatten().to_numpy(),
    )
    return matrix


def build_index(
    vectors: DataFrame,
    projections: int = 16,
    confidence: float = 0.98,
    shard_rows: int = 8_192,
    sample_rows: int = 32_768,
    seed: int = 0,
) -> VectorIndex:
    """Index every row's `embedding` by its `vec_id`.

    A search finds each true neighbour with probability at least `confidence`; 1 makes it exhaustive.
    Only the top of the tree is fitted on a sample, of at most `sample_rows` projected points. A cell with
    more than `shard_rows` rows, such as one with many duplicate vectors, is hash-partitioned into parts.

    A row is skipped if its id is null, or if its vector is null, zero or has a null or non-finite
    component. Shorter vectors are zero-padded. Duplicate rows are indexed separately.
    """
    valid = _filter_valid_vectors(vectors)
    num_rows, width, max_norm = valid.agg(
        *exprs("count(*)", "max(size(embedding))", "max(norm)")
    ).first()
    matrix = np.random.default_rng(seed).normal(size=((width or 0) + 1, projections))
    projection = Projection(
        matrix, max_norm or 1.0, chi_square_quantile(confidence, projections)
    )

    def project(batch: pa.Array) -> np.ndarray:
        return projection.of_points(_to_padded_matrix(batch, width))

    hashed = valid.withColumn(
        "draw", expr(f"pmod(xxhash64({seed}, vec_id), {max(num_rows, 1)})")
    )
    sample = with_computed_columns(
        hashed.where(f"draw < {sample_rows}"),
        lambda batch: [list(project(batch))],
        "at array<double>",
        "embedding",
    )
    sample = (
        sample.orderBy("draw", "vec_id")
        .limit(sample_rows)
        .select("at")
        .toArrow()["at"]
        .combine_chunks()
    )
    tree = KdTree.fit(
        _to_padded_matrix(sample, projections),
        min(num_rows / shard_rows, sample_rows / _SAMPLE_ROWS_PER_CELL),
    )

    assigned = with_computed_columns(
        valid, lambda batch: [tree.locate(project(batch))], "cell long", "embedding"
    )
    assigned = write_through(
        assigned.selectExpr(
            "cell", "vec_id", "embedding", "monotonically_increasing_id() AS row"
        )
    )
    cells = write_through(
        assigned.groupBy("cell").agg(expr(f"ceil(count(*) / {shard_rows}) AS parts"))
    )
    points = assigned.join(broadcast(cells), "cell").selectExpr(
        "cell", "pmod(xxhash64(row), parts) AS part", "vec_id", "embedding"
    )
    return VectorIndex(points, cells, projection, tree, shard_rows)


def _visit(index: VectorIndex, visits: DataFrame, count: int) -> DataFrame:
    """Search the shard (`cell`, `part`) given by each row of `visits`. Hot shards are salted across several tasks."""
    projection = index.projection
    width = len(index.projection.matrix) - 1

    def search_batches(shard: ShardIndex, queries: pa.Table) -> Iterator[pa.Table]:
        for batch in queries.to_batches(_QUERY_BATCH_SIZE):
            ids = batch["query_id"].to_numpy()
            min_scores = batch["floor"].to_numpy()
            rows, vec_ids, scores = shard.search(
                ids, _to_padded_matrix(batch["embedding"], width), min_scores, count
            )
            columns = [batch["query"].take(rows), ids[rows], vec_ids, scores]
            yield pa.table(columns, schema=_SEARCH_RESULT_SCHEMA)

    def search(points: pa.Table, queries: pa.Table) -> pa.Table:
        if not (len(points) and len(queries)):
            return _SEARCH_RESULT_SCHEMA.empty_table()
        vectors = _to_padded_matrix(points["embedding"].combine_chunks(), width)
        return pa.concat_tables(
            search_batches(
                ShardIndex(points["vec_id"].to_numpy(), vectors, projection), queries
            )
        )

    shard_keys = ["cell", "part"]
    salt_counts = visits.groupBy(*shard_keys).agg(
        expr(f"ceil(count(*) / {math.ceil(index.shard_rows / 4)}) AS teams")
    )
    salt_counts = write_through(salt_counts)
    points = lookup(index.points, salt_counts, shard_keys).withColumn(
        "team", expr("explode(sequence(0L, teams - 1))")
    )
    queries = lookup(visits, salt_counts, shard_keys).withColumn(
        "team", expr("pmod(xxhash64(query), teams)")
    )
    task_expr = "array(cell, part, team) AS task"
    points = points.selectExpr(task_expr, "vec_id", "embedding")
    queries = queries.selectExpr(task_expr, "query", "query_id", "embedding", "floor")
    return (
        points.groupBy("task")
        .cogroup(queries.groupBy("task"))
        .applyInArrow(search, from_arrow_schema(_SEARCH_RESULT_SCHEMA))
    )


def nearest_neighbours(
    index: VectorIndex, queries: DataFrame, count: int = 20
) -> DataFrame:
    """Return the approximate top `count` indexed rows by inner product for each query's `vec_id` and `embedding`.

    The result has `query_id`, a 1-based `rank`, `vec_id` and `score`, the inner product of the original vectors
    in double precision. Ties go to the smaller id. Rows with the query's own id are excluded, and queries that
    `build_index` would skip get no results. Duplicate queries are answered separately. Other columns are ignored.
    """
    projection = index.projection
    tree = index.tree
    width = len(index.projection.matrix) - 1
    cells = broadcast(index.cells)

    def find_home_cells(batch: pa.Array) -> list[np.ndarray]:
        return [tree.locate(projection.of_queries(_to_padded_matrix(batch, width)))]

    def find_nearby_cells(batch: pa.Array) -> list[pa.Array]:
        min_scores, vectors = np.hsplit(_to_padded_matrix(batch, width + 1), [1])
        rows, leaves, _ = tree.within(
            projection.of_queries(vectors),
            projection.reach(vectors, min_scores.ravel()),
        )
        return [
            pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(rows, minlength=len(batch))), leaves
            )
        ]

    valid_queries = (
        _filter_valid_vectors(queries)
        .where(lit(width > 0))
        .selectExpr("vec_id AS query_id", "embedding")
    )
    valid_queries = with_computed_columns(
        valid_queries, find_home_cells, "home long", "embedding"
    )
    valid_queries = write_through(
        valid_queries.withColumn("query", monotonically_increasing_id())
    )
    home_part_expr = "pmod(xxhash64(query_id), parts)"
    home_visits = valid_queries.join(cells, expr("home = cell")).selectExpr(
        "*", f"{home_part_expr} AS part"
    )
    home_results = write_through(
        _visit(index, home_visits.withColumn("floor", lit(-math.inf)), count)
    )

    min_scores = home_results.groupBy("query").agg(
        expr(f"IF(count(*) = {count}, min(score), NULL) AS floor")
    )
    bounded = valid_queries.join(min_scores, "query", "left").fillna(
        {"floor": -math.inf}
    )
    routed = with_computed_columns(
        bounded,
        find_nearby_cells,
        "near array<long>",
        "array(floor) || embedding",
        _ROUTED_COMPONENTS,
    )
    other_visits = (
        routed.selectExpr("* EXCEPT (near)", "explode(near) AS cell")
        .join(cells, "cell")
        .selectExpr("*", "explode(sequence(0L, parts - 1)) AS part")
        .where(f"cell != home OR part != {home_part_expr}")
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query ORDER BY score DESC, vec_id) AS rank"
    )
    ranked = home_results.union(_visit(index, other_visits, count)).selectExpr(
        "query_id", rank_expr, "vec_id", "score"
    )
    return ranked.where(f"rank <= {count}")


def measure_recall(index: VectorIndex, queries: DataFrame, count: int = 20) -> float:
    """Return the fraction of the true top `count` neighbours that `nearest_neighbours` finds, or 1 if there are none.

    The ground truth comes from an exhaustive search that compares each query with every row, shard by shard.
    """
    exhaustive = replace(index, projection=replace(index.projection, stop_at=math.inf))
    exact = write_through(
        nearest_neighbours(exhaustive, queries, count).select("query_id", "vec_id")
    )
    missed = exact.exceptAll(
        nearest_neighbours(index, queries, count).select(*exact.columns)
    )
    return 1 - missed.count() / max(exact.count(), 1)
