"""Shared checkpoint storage for intermediate results that must survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="effortbook-"))
    return configured_dir or sc.getCheckpointDir()


def make_unique_checkpoint_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/effortbook-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` so that it is computed once and its lineage is truncated."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def write_through(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet and read it back, giving the planner accurate size statistics.

    Use this instead of `materialize` in loops. A checkpoint inherits its plan's size estimate, and joins multiply
    estimates, so after a dozen iterations the planner spends minutes on numbers with millions of digits.
    """
    path = make_unique_checkpoint_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
