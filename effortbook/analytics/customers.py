"""Customer analytics. A customer is an email address that a project lists as a contact or supervisor."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from effortbook.conventions import LOCAL_ZONE
from effortbook.functions.commands import get_commands_by_name
from effortbook.functions.sketches import distinct_estimate, distinct_sketch
from effortbook.functions.sql import exprs, total
from effortbook.functions.text import ascii_lower, is_address
from effortbook.operators.commands import extract_unfiltered_commands
from effortbook.operators.graphs import connected_components
from effortbook.operators.joins import lookup, semi_join, union_by_name
from effortbook.operators.projects import build_project_headers
from effortbook.schemas import ISSUE_KEY
from effortbook.workspace import materialize


def _address_mentions(issues: DataFrame, notes: DataFrame) -> DataFrame:
    """Return one row per mention with the lowercased `address` and its `role`, including for unknown issues."""
    mentions = extract_unfiltered_commands(
        issues, notes, get_commands_by_name("contact", "supervisor")
    ).where(is_address("written"))
    return mentions.selectExpr(
        *ISSUE_KEY, f"{ascii_lower('written')} AS address", "name AS role"
    )


def customer_directory(issues: DataFrame, notes: DataFrame) -> DataFrame:
    """Build the mailing list: one row per address with its project count, time spent and date range."""
    roles = (
        _address_mentions(issues, notes)
        .groupBy("address", *ISSUE_KEY)
        .agg(
            *exprs(
                "bool_or(role = 'contact') AS is_contact",
                "bool_or(role = 'supervisor') AS is_supervisor",
            )
        )
    )
    projects = issues.selectExpr(
        *ISSUE_KEY, "title", "created_at", "time_stats.total_time_spent"
    )
    agg_exprs = exprs(
        "count(*) AS project_count",
        "count_if(is_contact) AS as_contact",
        "count_if(is_supervisor) AS as_supervisor",
        f"{total('total_time_spent')} AS spent_s",
        "min(created_at) AS first_project_at",
        "max(created_at) AS last_project_at",
        "max_by(title, struct(created_at, project_id, iid)) AS last_title",
    )
    return lookup(roles, projects, ISSUE_KEY).groupBy("address").agg(*agg_exprs)


def _mentions_with_unit_and_year(
    issues: DataFrame, notes: DataFrame, zone: str
) -> DataFrame:
    """Enrich `_address_mentions` with each issue's top-level unit and local creation year."""
    projects = build_project_headers(issues, zone).selectExpr(
        *ISSUE_KEY, "coalesce(unit1, 'Unknown') AS unit1", "year1"
    )
    return lookup(_address_mentions(issues, notes), projects, ISSUE_KEY)


def customer_retention(
    issues: DataFrame, notes: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute retention per first-year cohort, counting the customers with a new project in each year."""
    return (
        _mentions_with_unit_and_year(issues, notes, zone)
        .groupBy("address")
        .agg(expr("collect_set(year1) AS years"))
        .selectExpr("array_min(years) AS cohort_year", "explode(years) AS year")
        .groupBy("cohort_year", "year")
        .agg(expr("count(*) AS customers"))
        .selectExpr(
            "*",
            "100D * customers / max(customers) OVER (PARTITION BY cohort_year) AS retained_pct",
        )
    )


def approx_customer_reach(
    issues: DataFrame, notes: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Estimate distinct customers per top-level unit and year, per unit, per year and overall.

    Sketches are built once per unit and year, then merged for the other levels. A cube over empty input
    has no grand total row, so a default of 0 is added.
    """
    level_expr = "element_at(array('unit_year', 'unit', 'year', 'all'), CAST(grouping_id() AS INT) + 1) AS level"
    return (
        _mentions_with_unit_and_year(issues, notes, zone)
        .groupBy("unit1", "year1")
        .agg(expr(f"{distinct_sketch('address')} AS sketch"))
        .cube("unit1", "year1")
        .agg(*exprs(level_expr, f"{distinct_estimate('sketch')} AS customers"))
        .unionByName(
            issues.sparkSession.sql("SELECT 'all' AS level, 0L AS customers"),
            allowMissingColumns=True,
        )
        .groupBy("level", "unit1", "year1")
        .agg(expr("max(customers) AS customers"))
    )


def customer_groups(issues: DataFrame, notes: DataFrame) -> DataFrame:
    """Assign each address to its connected component, where addresses are linked by shared projects.

    Each issue's addresses are linked to its minimum address, which avoids generating all pairs.
    """
    mentions = materialize(_address_mentions(issues, notes).drop("role").distinct())
    anchors = mentions.groupBy(*ISSUE_KEY).agg(expr("min(address) AS anchor"))
    anchored_mentions = lookup(
        mentions, semi_join(anchors, issues.select(*ISSUE_KEY)), ISSUE_KEY
    )
    edges = materialize(
        anchored_mentions.groupBy("address", "anchor").agg(expr("count(*) AS issues"))
    )
    components = connected_components(
        edges.selectExpr("address AS one", "anchor AS other")
    )
    anchored_issue_count = total("issues", "address = anchor")
    members = materialize(
        union_by_name(edges, components.selectExpr("node AS address", "component"))
        .groupBy("address")
        .agg(
            *exprs(
                "coalesce(min(component), address) AS component",
                f"{anchored_issue_count} AS anchored_issues",
            )
        )
    )
    groups = members.groupBy("component").agg(
        *exprs(
            "min(address) AS group_id",
            "count(*) AS group_size",
            "sum(anchored_issues) AS group_projects",
        )
    )
    return lookup(members, groups, ["component"]).selectExpr(
        "address", "group_id", "group_size", "group_projects"
    )
