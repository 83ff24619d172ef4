"""Clustering of staff by how their time is distributed across tasks."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, unwrap_udt

from effortbook.functions.labels import label_values
from effortbook.functions.sql import exprs
from effortbook.models.features import (
    validate_model_size,
    sparse_vector,
    training_partitions,
    with_feature_indices,
)
from effortbook.operators.joins import lookup
from effortbook.operators.resets import get_effective_time_entries
from effortbook.schemas import ISSUE_KEY
from effortbook.workspace import materialize


class WorkProfiles(NamedTuple):
    """Each person's cluster and distance to its centroid, and each cluster's mean share per task."""

    people: DataFrame
    cluster_means: DataFrame


def task_shares(issues: DataFrame, notes: DataFrame) -> DataFrame:
    """Compute each task's `share` of a person's `total_s`, splitting time entries evenly across the issue's tasks."""
    issue_tasks = issues.selectExpr(
        *ISSUE_KEY, f"array_distinct({label_values('labels', 'task')}) AS tasks"
    )
    return (
        get_effective_time_entries(issue_tasks, notes)
        .where("author IS NOT NULL AND seconds > 0")
        .selectExpr(
            "author",
            "seconds",
            "size(tasks) AS parts",
            "posexplode(tasks) AS (task_index, task)",
        )
        .groupBy("author", "task")
        .agg(
            *exprs(
                "sum(seconds / parts) AS task_s",
                "sum(IF(task_index = 0, seconds, 0)) AS counted_once_s",
            )
        )
        .selectExpr("*", "sum(counted_once_s) OVER (PARTITION BY author) AS total_s")
        .selectExpr("author", "total_s", "task", "round(task_s / total_s, 12) AS share")
    )


def _assign_clusters(shares: DataFrame, num_clusters: int) -> DataFrame:
    """Assign each person to a cluster, using sparse feature vectors with one dimension per task."""
    task_indices = with_feature_indices(shares.select("task").distinct(), "task")
    num_tasks = task_indices.count()
    validate_model_size(
        num_clusters * num_tasks, f"{num_clusters} clusters over {num_tasks:,} tasks"
    )
    vectors = materialize(
        lookup(shares, task_indices, ["task"])
        .repartition(training_partitions(shares.count()), "author")
        .groupBy("author")
        .agg(expr("sort_array(collect_list(struct(axis, share AS value))) AS cells"))
        .sortWithinPartitions("author")
        .select("author", sparse_vector(num_tasks, "cells").alias("features"))
    )
    num_clusters = (
        vectors.select(unwrap_udt("features")).distinct().limit(num_clusters).count()
    )
    if num_clusters < 2:
        return vectors.selectExpr("author", "0 AS cluster")
    model = KMeans(
        k=num_clusters, seed=1, maxIter=100, tol=1e-3, predictionCol="cluster"
    ).fit(vectors)
    return model.transform(vectors).select("author", "cluster")


def work_profiles(
    issues: DataFrame, notes: DataFrame, num_clusters: int = 6
) -> WorkProfiles:
    """Cluster people by their `task_shares` with k-means."""
    shares = materialize(task_shares(issues, notes))
    members = materialize(shares.join(_assign_clusters(shares, num_clusters), "author"))
    sizes = members.groupBy("cluster").agg(expr("count(DISTINCT author) AS people"))
    sums = members.groupBy("cluster", "task").agg(expr("sum(share) AS shares"))
    centroids = materialize(
        lookup(sums, sizes, ["cluster"]).selectExpr(
            "cluster", "task", "shares / people AS mean_share"
        )
    )

    # |profile - mean|^2 = |mean|^2 + sum(share * (share - 2 * mean)), summing over only the person's own tasks.
    squared_norms = centroids.groupBy("cluster").agg(
        expr("sum(mean_share * mean_share) AS mean_norm")
    )
    partial_distances = (
        lookup(members, centroids, ["cluster", "task"], "left")
        .groupBy("author", "total_s", "cluster")
        .agg(expr("sum(share * (share - 2 * mean_share)) AS own_part"))
    )
    people = lookup(partial_distances, squared_norms, ["cluster"], "left").selectExpr(
        "author",
        "total_s",
        "cluster",
        "sqrt(greatest(round(mean_norm + own_part, 14), 0)) AS distance",
    )
    return WorkProfiles(people, centroids)
