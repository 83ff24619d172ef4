"""Persistence for fitted Spark ML pipelines."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from effortbook.sources import files
from effortbook.sources.releases import SUCCESS_MARKER, current_release, publish_release


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a pipeline, superseding the previous release."""
    files.write_text(
        spark, f"{publish_release(spark, path, model.save)}/{SUCCESS_MARKER}", ""
    )


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved pipeline."""
    return PipelineModel.load(current_release(spark, path))
