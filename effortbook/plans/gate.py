"""Per-tracker strict mode: publish only the trackers that have no invalid values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from effortbook.conventions import LOCAL_ZONE
from effortbook.functions.sql import exprs
from effortbook.operators.changes import compute_changes
from effortbook.operators.joins import build_key_set, semi_join, union_by_name
from effortbook.operators.projects import build_project_table, drop_label_lists
from effortbook.plans.products import materialize_parsed_notes, publish_rejects
from effortbook.schemas import ISSUE_KEY, PROJECTS
from effortbook.sources.batch_table import BatchTable
from effortbook.sources.tables import publish_table


def published_project_store(spark: SparkSession, output: str) -> BatchTable:
    """Return the table of each tracker's projects as of its last successful validation."""
    return BatchTable(spark, f"{output}/published_projects", PROJECTS, ISSUE_KEY)


def _summarize_validation(issues: DataFrame, rejects: DataFrame) -> DataFrame:
    rejects_per_issue = rejects.groupBy(*ISSUE_KEY).agg(expr("count(*) AS rejects"))
    aggregations = exprs(
        "count_if(rejects IS NULL) AS issue_count",
        "coalesce(sum(rejects), 0) AS reject_count",
        "count(rejects) AS bad_issues",
        "min(iid) AS first_bad_iid",
        "count(rejects) = 0 AS published",
    )
    return (
        union_by_name(issues.select("project_id"), rejects_per_issue)
        .groupBy("project_id")
        .agg(*aggregations)
    )


def publish_clean_trackers(
    trackers: DataFrame,
    issues: DataFrame,
    notes: DataFrame,
    output: str,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Replace the project rows of valid trackers, write the rejects, and return each tracker's validation result.

    A tracker that fails validation keeps its existing rows, but `published_rows` counts only this run's rows.
    """
    notes = materialize_parsed_notes(notes)
    validation = publish_table(
        _summarize_validation(issues, publish_rejects(issues, notes, output)),
        f"{output}/verdicts",
    )
    valid_keys = build_key_set(validation.where("published"), ["project_id"])
    projects = drop_label_lists(
        build_project_table(
            semi_join(issues, valid_keys), semi_join(notes, valid_keys), zone
        )
    )
    table = published_project_store(issues.sparkSession, output)
    table.commit(
        compute_changes(semi_join(table.read(), valid_keys), projects, ISSUE_KEY),
        table.next_batch(),
    )
    row_counts = (
        semi_join(table.read(), valid_keys)
        .groupBy("project_id")
        .agg(expr("count(*) AS stored_rows"))
    )
    return (
        validation.join(
            trackers.selectExpr("project_id", "path_with_namespace AS tracker"),
            "project_id",
            "left",
        )
        .join(row_counts, "project_id", "left")
        .selectExpr(
            "project_id",
            "tracker",
            *validation.columns[1:],
            "coalesce(stored_rows, 0) AS published_rows",
        )
    )
