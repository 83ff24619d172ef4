"""Graph analytics on relationships between projects, and between people and projects."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from effortbook.functions.sql import exact_sum, exprs, struct
from effortbook.operators.graphs import bipartite_pagerank, find_chain_roots
from effortbook.operators.joins import (
    build_key_set,
    get_latest_records,
    lookup,
    semi_join,
)
from effortbook.operators.notes import NOTE_ORDER, parse_notes
from effortbook.operators.resets import get_effective_time_entries, with_net_time
from effortbook.schemas import ISSUE_KEY
from effortbook.workspace import materialize


def duplicate_pointers(issues: DataFrame, notes: DataFrame) -> DataFrame:
    """Return issues whose latest duplicate note references another issue in the same tracker, as `duplicate_of`."""
    duplicate_refs = (
        parse_notes(notes)
        .where("duplicate_of IS NOT NULL")
        .selectExpr(*ISSUE_KEY, *NOTE_ORDER, "duplicate_of")
    )
    pointers = semi_join(
        get_latest_records(duplicate_refs, ISSUE_KEY, NOTE_ORDER).where(
            "duplicate_of != iid"
        ),
        issues.select(*ISSUE_KEY),
    )
    targets = issues.selectExpr("project_id", "iid AS duplicate_of")
    return semi_join(pointers, targets).selectExpr(*ISSUE_KEY, "duplicate_of")


def duplicate_chain_totals(issues: DataFrame, notes: DataFrame) -> DataFrame:
    """Return each issue in a group of duplicates, with the group's root issue and total time spent."""
    pointers = duplicate_pointers(issues, notes).selectExpr(
        "struct(project_id, iid) AS node",
        "struct(project_id, duplicate_of AS iid) AS target",
    )
    members = materialize(
        find_chain_roots(pointers)
        .selectExpr(
            "root.project_id",
            "explode(array(node.iid, root.iid)) AS iid",
            "root.iid AS root_iid",
        )
        .distinct()
    )
    members_with_time = materialize(
        with_net_time(members, semi_join(notes, build_key_set(members, ISSUE_KEY)))
    )
    group_cols = ["project_id", "root_iid"]
    group_totals = members_with_time.groupBy(*group_cols).agg(
        *exprs("count(*) AS family_size", f"{exact_sum('net_s')} AS family_s")
    )
    return lookup(members_with_time, group_totals, group_cols, "left").selectExpr(
        *ISSUE_KEY, "root_iid", "net_s AS own_s", "family_size", "family_s"
    )


def key_people_rank(issues: DataFrame, notes: DataFrame) -> DataFrame:
    """Compute each person's PageRank in the bipartite person-project graph, weighted by time spent."""
    edges = (
        get_effective_time_entries(issues.select(*ISSUE_KEY), notes)
        .where("author IS NOT NULL")
        .groupBy("author", *ISSUE_KEY)
        .agg(expr(f"{exact_sum('seconds')} AS weight"))
        .where("weight > 0")
        .selectExpr("author AS node", f"{struct(ISSUE_KEY)} AS hub", "weight")
    )
    return bipartite_pagerank(edges).selectExpr(
        "node AS author", "degree AS project_count", "score"
    )
