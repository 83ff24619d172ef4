"""Feature extraction helpers for words and labels."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json

from effortbook.functions.sql import literal
from effortbook.operators.ordered import OrderedGroups
from effortbook.schemas import struct_type

# Email addresses, mentions, links and command tags are stripped because they do not describe the work.
_NON_PROSE_PATTERN = literal(r"(?<!\S)[^\s@/]*+[@/]\S*+")
_WORD_PATTERN = literal(r"\p{L}{3,}+")

# Spark ML holds a model as one dense matrix in every process.
MAX_MODEL_CELLS = 100_000_000

_EXAMPLES_PER_PARTITION = 50_000
_MIN_PARTITIONS = 8


def words(text: str) -> str:
    """Return a SQL expression that extracts lowercased words of three or more letters from `text`.

    The non-prose regex is skipped for text that contains neither `@` nor `/`.
    """
    prose = f"IF(contains({text}, '@') OR contains({text}, '/'), regexp_replace({text}, {_NON_PROSE_PATTERN}, ''), {text})"
    return f"regexp_extract_all(lower({prose}), {_WORD_PATTERN}, 0)"


def with_feature_indices(distinct_values: DataFrame, column: str) -> DataFrame:
    """Add `axis`, a zero-based feature index ordered by `column`. The input values must be distinct."""
    indexed = (
        OrderedGroups.of(distinct_values, [], [column]).scan(totals={"axis": "1"}).rows
    )
    return indexed.withColumn("axis", expr("axis - 1"))


def sparse_vector(size: int, entries: str) -> Column:
    """Build a sparse vector from an array of (`axis`, `value`) structs sorted by `axis`.

    A JSON round trip is the only way to construct a vector from SQL.
    """
    fields = f"struct(0 AS type, {size:d} AS size, {entries}.axis AS indices, {entries}.value AS values) AS vector"
    return from_json(
        expr(f"to_json(struct({fields}))"), struct_type(vector=VectorUDT())
    )["vector"]


def validate_model_size(num_cells: int, reason: str) -> None:
    """Raise `ValueError` if `num_cells` exceeds `MAX_MODEL_CELLS`."""
    if num_cells > MAX_MODEL_CELLS:
        raise ValueError(
            f"{reason} need a model of {num_cells:,} numbers, but {MAX_MODEL_CELLS:,} fit. Split the input."
        )


def training_partitions(num_examples: int) -> int:
    """Return the number of hash partitions for a seeded model's training data.

    Seeded sampling depends on row position, so the partition count must be derived from the data, not the cluster.
    """
    return max(num_examples // _EXAMPLES_PER_PARTITION, _MIN_PARTITIONS)
