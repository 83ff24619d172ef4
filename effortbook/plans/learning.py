"""Jobs that train a model on historical projects, save it, and score the remaining projects.

A saved model is a Spark ML pipeline that accepts issues in their stored schema. With `refit=False`, a job
scores the issues with the model that a previous run saved in `output`.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from effortbook.functions.sql import literal
from effortbook.models.durations import (
    fit_effort,
    fit_savings,
    predict_seconds,
    with_reported_savings,
)
from effortbook.models.profiles import WorkProfiles, work_profiles
from effortbook.models.tasks import TASKS, fit_tasks, suggest_tasks
from effortbook.models.topics import Topics, find_topics
from effortbook.schemas import ISSUE_KEY
from effortbook.sources.models import load_model, save_model
from effortbook.sources.tables import publish_tables
from effortbook.workspace import materialize


def _load_or_fit_model(
    fit: Callable[[DataFrame], PipelineModel],
    issues: DataFrame,
    cutoff: datetime,
    path: str,
    refit: bool,
) -> PipelineModel:
    if not refit:
        return load_model(issues.sparkSession, path)
    model = fit(issues.where(f"created_at < {literal(cutoff)}"))
    save_model(issues.sparkSession, model, path)
    return model


def predict_effort(
    issues: DataFrame, since: datetime, output: str, refit: bool = True
) -> DataFrame:
    """Predict the time spent on each issue created at or after `since`, training on earlier completed issues."""
    model = _load_or_fit_model(
        fit_effort, issues, since, f"{output}/effort_model", refit
    )
    predictions = predict_seconds(
        model, issues.where(f"created_at >= {literal(since)}"), "predicted_s"
    )
    return predictions.selectExpr(
        *ISSUE_KEY, "predicted_s", "time_stats.total_time_spent AS actual_s"
    )


def estimate_savings(
    issues: DataFrame,
    notes: DataFrame,
    since: datetime,
    output: str,
    refit: bool = True,
) -> DataFrame:
    """Estimate the time saved by closed issues with no reported savings.

    Closed issues created at or after `since` are also scored, as a holdout set.
    """
    closed_issues = materialize(
        with_reported_savings(issues.where("state = 'closed'"), notes).drop(
            "description"
        )
    )
    model = _load_or_fit_model(
        fit_savings, closed_issues, since, f"{output}/savings_model", refit
    )
    issues_to_score = closed_issues.where(
        f"reported_s IS NULL OR created_at >= {literal(since)}"
    )
    return predict_seconds(model, issues_to_score, "estimated_s").selectExpr(
        *ISSUE_KEY, "reported_s", "estimated_s"
    )


def suggest_task_labels(
    issues: DataFrame, since: datetime, output: str, refit: bool = True
) -> DataFrame:
    """Suggest a task label for issues created at or after `since`, and for earlier issues without one."""
    model = _load_or_fit_model(fit_tasks, issues, since, f"{output}/task_model", refit)
    flagged_issues = issues.selectExpr("*", f"size({TASKS}) > 0 AS has_tasks")
    issues_to_score = flagged_issues.where(
        f"NOT has_tasks OR created_at >= {literal(since)}"
    )
    return suggest_tasks(model, issues_to_score).selectExpr(
        *ISSUE_KEY, "has_tasks", "suggested_task", "confidence"
    )


def publish_work_profiles(
    issues: DataFrame, notes: DataFrame, output: str, num_clusters: int = 6
) -> WorkProfiles:
    """Write each person's cluster assignment and each cluster's mean profile under `work_profiles`."""
    tables = work_profiles(issues, notes, num_clusters)._asdict()
    return WorkProfiles(
        **publish_tables(issues.sparkSession, tables, f"{output}/work_profiles")
    )


def publish_topics(
    issues: DataFrame, notes: DataFrame, output: str, num_topics: int = 10
) -> Topics:
    """Write the topics and each project's topic weights under `topics`."""
    return Topics(
        **publish_tables(
            issues.sparkSession,
            find_topics(issues, notes, num_topics)._asdict(),
            f"{output}/topics",
        )
    )
