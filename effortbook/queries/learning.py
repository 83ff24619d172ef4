"""Machine learning queries: prediction, label suggestion, clustering and topic modelling.

Models are trained on projects created before `since` and saved in `output`. With `refit=False`,
training is skipped and the saved model scores the projects.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from effortbook.plans import learning
from effortbook.queries.defaults import TRAINING_CUTOFF
from effortbook.sources.tables import read_table, read_tracker_data
from effortbook.workspace import make_unique_checkpoint_path


def effort_prediction(
    spark: SparkSession,
    source: str,
    since: datetime = TRAINING_CUTOFF,
    output: str | None = None,
    refit: bool = True,
) -> DataFrame:
    """Predict the time spent on newer projects with a model trained on completed ones."""
    return learning.predict_effort(
        read_table(spark, source, "issues"),
        since,
        output or make_unique_checkpoint_path(spark),
        refit,
    )


def savings_estimation(
    spark: SparkSession,
    source: str,
    since: datetime = TRAINING_CUTOFF,
    output: str | None = None,
    refit: bool = True,
) -> DataFrame:
    """Estimate the time saved by closed projects with no customer-reported savings."""
    return learning.estimate_savings(
        *read_tracker_data(spark, source),
        since,
        output or make_unique_checkpoint_path(spark),
        refit
    )


def task_label_suggestion(
    spark: SparkSession,
    source: str,
    since: datetime = TRAINING_CUTOFF,
    output: str | None = None,
    refit: bool = True,
) -> DataFrame:
    """Suggest a task label from the text of new and unlabelled projects."""
    issues = read_table(spark, source, "issues")
    return learning.suggest_task_labels(
        issues, since, output or make_unique_checkpoint_path(spark), refit
    )


def staff_work_profiles(
    spark: SparkSession, source: str, clusters: int = 6, output: str | None = None
) -> DataFrame:
    """Cluster staff by task distribution to identify who can cover for each other."""
    issues, notes = read_tracker_data(spark, source)
    return learning.publish_work_profiles(
        issues, notes, output or make_unique_checkpoint_path(spark), clusters
    ).people


def project_topics(
    spark: SparkSession, source: str, topics: int = 10, output: str | None = None
) -> DataFrame:
    """Extract topics from titles, summaries and comments, and report the time spent per topic."""
    return learning.publish_topics(
        *read_tracker_data(spark, source),
        output or make_unique_checkpoint_path(spark),
        topics
    ).themes
