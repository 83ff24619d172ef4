"""Persistence for nested project records: Parquet for later analysis, JSON Lines for data exchange."""

from pyspark.sql import DataFrame, SparkSession

from effortbook.schemas import SNAPSHOT
from effortbook.sources.releases import (
    current_release,
    writer_with_success_marker,
    publish_release,
)

_ISO_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_snapshot(projects_df: DataFrame, path: str) -> None:
    """Save the project records, superseding the previous snapshot."""
    publish_release(
        projects_df.sparkSession, path, writer_with_success_marker(projects_df).parquet
    )


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Load a saved snapshot."""
    return spark.read.schema(SNAPSHOT).parquet(current_release(spark, path))


def write_projects_json(projects_df: DataFrame, path: str) -> None:
    """Export the project records with ISO 8601 timestamps and durations in whole seconds."""
    publish_release(
        projects_df.sparkSession,
        path,
        writer_with_success_marker(projects_df)
        .option("timestampNTZFormat", _ISO_TIME)
        .json,
    )


def read_projects_json(spark: SparkSession, path: str) -> DataFrame:
    """Read exported project records. Fails on a malformed line, since skipping it would lose a project."""
    reader = spark.read.schema(SNAPSHOT).options(
        timestampNTZFormat=_ISO_TIME, mode="FAILFAST"
    )
    return reader.json(current_release(spark, path))
