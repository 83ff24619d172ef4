"""Parquet table I/O: reading inputs with their declared schemas, and publishing outputs."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from effortbook.concurrency import run_concurrently
from effortbook.operators.trackers import find_tracker, filter_by_tracker
from effortbook.schemas import INPUT_TABLES
from effortbook.sources import files
from effortbook.sources.releases import (
    SUCCESS_MARKER,
    current_release,
    current_releases,
    writer_with_success_marker,
    publish_release,
)


class SchemaError(ValueError):
    """Raised when a column of an input table is missing or has the wrong type."""


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Resolve an input table to `<folder>/<name>.parquet`, falling back to the release published by a load job."""
    parquet_path = f"{folder}/{name}.parquet"
    candidates = (
        [parquet_path]
        if files.exists(spark, parquet_path)
        else current_releases(spark, f"{folder}/{name}")
    )
    if not candidates:
        raise FileNotFoundError(
            f"The input table {name} is missing: there is no {parquet_path}, and no job has loaded it."
        )
    return candidates[0]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(
        table_path(spark, folder, name)
    )


def read_optional_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table that not every team maintains, returning an empty DataFrame if it is missing."""
    try:
        return read_table(spark, folder, name)
    except FileNotFoundError:
        return empty_table(spark, INPUT_TABLES[name])


def read_raw_input(
    spark: SparkSession,
    folder: str,
    name: str,
    read_files: Callable[[SparkSession, str], DataFrame],
) -> DataFrame:
    """Read raw text input from `<folder>/<name>.parquet`, falling back to the files in `<folder>/<name>`."""
    if files.exists(spark, f"{folder}/{name}.parquet"):
        return read_table(spark, folder, name)
    return read_files(spark, f"{folder}/{name}")


def read_tracker_data(
    spark: SparkSession, folder: str, tracker: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the issues and notes of all trackers, or of the single one whose name or path contains `tracker`."""
    issues_df = read_table(spark, folder, "issues")
    notes_df = read_table(spark, folder, "notes")
    if tracker is None:
        return issues_df, notes_df
    project_id = find_tracker(read_table(spark, folder, "trackers"), tracker).project_id
    return filter_by_tracker(issues_df, project_id), filter_by_tracker(
        notes_df, project_id
    )


def _find_schema_mismatches(
    field_path: str, expected: DataType, actual: DataType | None
) -> list[str]:
    if actual is None:
        return [f"{field_path} is missing"]
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        actual_types = {field.name: field.dataType for field in actual}
        return [
            mismatch
            for field in expected
            for mismatch in _find_schema_mismatches(
                f"{field_path}.{field.name}",
                field.dataType,
                actual_types.get(field.name),
            )
        ]
    if isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        return _find_schema_mismatches(
            field_path, expected.elementType, actual.elementType
        )
    return (
        []
        if expected == actual
        else [f"{field_path} is {actual.simpleString()}, not {expected.simpleString()}"]
    )


def check_schemas(spark: SparkSession, folder: str, *table_names: str) -> None:
    """Raise `SchemaError` on missing or mistyped fields. A read with an explicit schema fills missing ones with nulls."""
    mismatches = []
    for name in table_names:
        actual_schema = spark.read.parquet(table_path(spark, folder, name)).schema
        mismatches += _find_schema_mismatches(name, INPUT_TABLES[name], actual_schema)
    if mismatches:
        raise SchemaError("; ".join(mismatches))


def compute_fingerprint(spark: SparkSession, folder: str, *table_names: str) -> str:
    """Return a short hash that changes when any of the tables' files change. Only file metadata is read."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load([table_path(spark, folder, name) for name in table_names])
    return files_df.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from any query plan."""
    return (
        spark.range(0)
        .selectExpr(f"inline(array(CAST(NULL AS {schema.simpleString()})))")
        .limit(0)
    )


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as the Parquet table at `path`, superseding the previous release, and read it back."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(
        publish_release(spark, path, writer_with_success_marker(df).parquet)
    )


def read_published_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current release of the Parquet table at `path`."""
    return spark.read.parquet(current_release(spark, path))


def publish_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Publish the tables under their names in `folder` as one release, committed once all are written."""

    def write_tables(release_folder: str) -> None:
        run_concurrently(
            spark,
            {
                name: partial(df.write.parquet, f"{release_folder}/{name}")
                for name, df in tables.items()
            },
        )
        files.write_text(spark, f"{release_folder}/{SUCCESS_MARKER}", "")

    release_folder = publish_release(spark, folder, write_tables)
    return {
        name: spark.read.schema(df.schema).parquet(f"{release_folder}/{name}")
        for name, df in tables.items()
    }
