"""Streaming file sources, and replay of stored tables as streams for backfills."""

import math
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from effortbook.schemas import INPUT_TABLES
from effortbook.sources import files
from effortbook.sources.releases import list_committed_folders
from effortbook.sources.tables import read_table, table_path
from effortbook.workspace import make_unique_checkpoint_path


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving at `path` as a stream."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def follow_table(
    spark: SparkSession, source: str, name: str, batches: int = 1
) -> DataFrame:
    """Stream an input table's existing files in about `batches` micro-batches, then new files as they arrive.

    File streams require a directory or a glob, so a single-file table is read through a glob. Tables
    published by an ingestion job also use a glob, so that each committed release is read once.
    """
    path = table_path(spark, source, name)
    if path != f"{source}/{name}.parquet":
        releases = map(
            posixpath.basename,
            list_committed_folders(spark, f"{source}/{name}", "release").values(),
        )
        path = f"{source}/{name}/{{{','.join(releases)}}}"
    elif files.is_file(spark, path):
        path = f"{source}/{name}[.]parquet"
    file_count = len(spark.read.schema(INPUT_TABLES[name]).parquet(path).inputFiles())
    return read_file_stream(
        spark, path, INPUT_TABLES[name], math.ceil(file_count / batches)
    )


def replay_table(
    spark: SparkSession, source: str, name: str, batches: int
) -> DataFrame:
    """Replay all rows of an input table as a stream of about `batches` micro-batches.

    File streams read whole files, so a table with too few files is first copied into smaller ones.
    """
    df = read_table(spark, source, name)
    path = table_path(spark, source, name)
    if len(df.inputFiles()) <= batches:
        path = make_unique_checkpoint_path(spark)
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / batches**2)
        ).parquet(path)
        df = spark.read.schema(df.schema).parquet(path)
    return read_file_stream(
        spark, path, df.schema, math.ceil(len(df.inputFiles()) / batches)
    )


def split_feed(change_feed: DataFrame, batches: int) -> list[DataFrame]:
    """Split a stored change feed into at most `batches` similarly sized batches, by ascending `event_id` range."""
    percentiles = ", ".join(f"{i / batches}D" for i in range(batches))
    boundaries = sorted(
        set(
            change_feed.selectExpr(
                f"approx_percentile(event_id, array({percentiles}))"
            ).first()[0]
            or []
        )
    )[1:]
    lower_bounds = ["true", *(f"event_id >= {boundary}" for boundary in boundaries)]
    upper_bounds = [*(f"event_id < {boundary}" for boundary in boundaries), "true"]
    return [
        change_feed.where(f"{lower} AND {upper}")
        for lower, upper in zip(lower_bounds, upper_bounds)
    ]
