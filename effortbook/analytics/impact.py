"""Project impact metrics for funders and annual reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from effortbook.conventions import HOUR, LOCAL_ZONE, UNREPORTED_LABELS, WORK_DAY
from effortbook.functions.commands import KPI_NAMES, get_commands_by_name
from effortbook.functions.labels import has_any_label
from effortbook.functions.sql import exact_sum, exprs, total, to_wide_decimal
from effortbook.operators.commands import pivot_metadata, extract_unfiltered_commands
from effortbook.operators.durations import format_durations
from effortbook.operators.joins import build_key_set, semi_join, union_by_name
from effortbook.operators.labels import with_label_lists
from effortbook.operators.projects import build_project_table
from effortbook.operators.resets import aggregate_yearly_time
from effortbook.schemas import ISSUE_KEY
from effortbook.workspace import materialize


def reported_projects(
    issues: DataFrame, notes: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Build the wide project table, excluding projects with any of the `UNREPORTED_LABELS`."""
    return build_project_table(
        issues.where(f"NOT {has_any_label('labels', UNREPORTED_LABELS)}"), notes, zone
    )


def annual_impact(projects: DataFrame) -> DataFrame:
    """Roll up project counts, effort and KPIs per activity year and top-level unit, per year and overall.

    The multiplier is time saved divided by time spent, over projects that have both. A rollup over empty
    input has no grand total, so an all-null placeholder row is added, which does not affect the aggregates.
    """
    multiplier_filter = "FILTER (WHERE timesaved IS NOT NULL AND timespent_s > 0)"
    agg_exprs = exprs(
        "CASE grouping_id() WHEN 0 THEN 'unit' WHEN 1 THEN 'year' ELSE 'all' END AS level",
        "count(iid) AS project_count",
        f"{total('duration_inferred_s')} / {WORK_DAY} AS effort_d",
        f"{total('timesaved')} / {WORK_DAY} AS saved_d",
        *(f"{total(name)} AS {name}" for name in KPI_NAMES if name != "timesaved"),
        f"double(sum({to_wide_decimal('timesaved')}) {multiplier_filter}) / sum({to_wide_decimal('timespent_s')}) {multiplier_filter} AS multiplier",
    )
    return (
        union_by_name(
            projects, projects.sparkSession.sql("SELECT CAST(NULL AS BIGINT) AS iid")
        )
        .withColumn("unit1", expr("coalesce(unit1, 'Unknown')"))
        .rollup("year", "unit1")
        .agg(*agg_exprs)
        .where("project_count > 0 OR level = 'all'")
        .selectExpr("level", "* EXCEPT (level)")
    )


def rank_projects_by_savings(projects: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` projects by time saved per top-level unit and activity year, with their rank in `place`.

    Spark applies the limit within each task before the shuffle, so a large unit is never fully sorted.
    """
    rank_expr = "row_number() OVER (PARTITION BY unit1, year ORDER BY timesaved DESC, project_id, iid) AS place"
    return (
        projects.where("timesaved > 0 AND unit1 IS NOT NULL")
        .selectExpr(
            "unit1",
            "year",
            rank_expr,
            *ISSUE_KEY,
            "title",
            "timesaved",
            "timesaved_multiplier",
        )
        .where(f"place <= {top_n:d}")
    )


def top_savings_projects(
    issues: DataFrame, notes: DataFrame, top_n: int = 10, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return the top reported projects from `rank_projects_by_savings`, building summaries only for those."""
    top_projects = materialize(
        rank_projects_by_savings(reported_projects(issues, notes, zone), top_n)
    )
    top_keys = build_key_set(top_projects, ISSUE_KEY)
    summaries = extract_unfiltered_commands(
        semi_join(issues, top_keys),
        semi_join(notes, top_keys),
        get_commands_by_name("summary"),
    )
    highlights = top_projects.join(
        pivot_metadata(summaries), ISSUE_KEY, "left"
    ).selectExpr(
        "unit1",
        "year",
        "place",
        *ISSUE_KEY,
        "title",
        "summary",
        "timesaved",
        "timesaved_multiplier",
    )
    return format_durations(highlights, "timesaved", into="saved_text", rounding=HOUR)


def task_effort(
    issues: DataFrame, notes: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Aggregate work days per task type and year, both in full and split evenly across each project's task types."""
    project_tasks = with_label_lists(issues).selectExpr(
        *ISSUE_KEY,
        "IF(size(task_list) > 0, array_distinct(task_list), array('(none)')) AS tasks",
    )
    agg_exprs = exprs(
        "count(*) AS project_count",
        f"{exact_sum('seconds')} / {WORK_DAY} AS days_touched",
        f"sum(seconds / size(tasks)) / {WORK_DAY} AS days_shared",
    )
    per_task = aggregate_yearly_time(project_tasks, notes, zone).selectExpr(
        "*", "explode(tasks) AS task"
    )
    return per_task.groupBy("task", "year").agg(*agg_exprs)
