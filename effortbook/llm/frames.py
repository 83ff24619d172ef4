"""DataFrame helpers shared by the operators: computed columns, and keys that handle null or duplicate ids."""

import ctypes
import platform
import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, explode_outer, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from effortbook.llm.arrays import iter_chunk_slices
from effortbook.operators.joins import build_key_set, lookup

# Sanitized text for Python workers: null becomes an empty string, and invalid UTF-8 becomes U+FFFD.
TEXT = "make_valid_utf8(coalesce(text, ''))"

# Distinguishes documents even if ids are null or duplicated. Keys sort by id, nulls last.
DOCUMENT_KEY = "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS text_hash)"

# Bytes of text that a task processes at a time, sized to keep its arrays in the CPU cache.
CHUNK_BYTES = 1 << 19

BATCH_BYTES = 1 << 22
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def temp_column_name() -> str:
    """Return a temporary column name that will not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size, unless the session already configures it.

    Both the JVM and the worker hold several off-heap copies of a batch, and retain that memory afterwards.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


def _release_memory() -> None:
    """Release freed memory to the OS, since a worker outlives its task and sits idle during later stages."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run `mapInArrow` over text data in small batches, and release worker memory afterwards."""

    def map_and_release(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(map_and_release, schema)


def with_computed_columns(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence[pa.Array | np.ndarray | list]],
    schema: str,
    source: str = TEXT,
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to each chunk of `source`.

    Existing columns with the same names are replaced. Only `source` is sent to Python, and nothing is shuffled.
    """
    _limit_arrow_batch_size(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    @arrow_udf(result_type)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch, chunk_size):
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(func(batch[chunk]), fields)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)
        _release_memory()

    # Wrapping the UDF in `explode` stops the optimizer from inlining it into a later filter and running it twice.
    temp_col = temp_column_name()
    packed = df.withColumn(
        temp_col, explode_outer(array(compute_columns(expr(source))))
    )
    return packed.withColumns(
        {field: packed[temp_col][field] for field in result_type.names}
    ).drop(temp_col)


def filter_by_keys(
    df: DataFrame, key_expr: str, keys: DataFrame, how: str
) -> DataFrame:
    """Filter `df` with a `left_semi` or `left_anti` join of `key_expr` to the `key` column of a materialized table.

    If a count shows that the key set is small, it is broadcast to avoid shuffling the texts.
    """
    temp_col = temp_column_name()
    key_set = build_key_set(keys.selectExpr(f"key AS {temp_col}"), [temp_col])
    return lookup(
        df.withColumn(temp_col, expr(key_expr)), key_set, [temp_col], how
    ).drop(temp_col)


def let(body: str, **bindings: str) -> str:
    """Build a SQL expression that evaluates each of `bindings` once, in order, and exposes it to `body` by name."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body
