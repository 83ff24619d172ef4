"""Nested project records and the six analysis tables derived from them.

A record holds a project's header, its label lists and three ordered lists: time entries, KPIs and
metadata. The ordered lists are unbounded, so they are paginated. The record with `page_offset` 0 has the
header and the first page of each list, which is enough for most projects. Later records contain only
list items, starting at their `page_offset`.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from effortbook.conventions import LOCAL_ZONE
from effortbook.functions.commands import (
    METADATA_COMMANDS,
    METADATA_NAMES,
    STANDARD_KPIS,
    Kpis,
    has_command,
)
from effortbook.functions.sql import exprs, is_one_of, struct, total, to_wide_decimal
from effortbook.operators.commands import (
    ITEM_ORDER,
    extract_commands,
    concat_metadata_pages,
    kpi_columns,
    metadata_columns,
    pivot_kpis,
)
from effortbook.operators.joins import (
    anti_join,
    build_key_set,
    semi_join,
    union_by_name,
)
from effortbook.operators.labels import (
    LABEL_LISTS,
    labels_table,
    tasks_table,
    with_all_flags,
)
from effortbook.operators.notes import NOTE_ORDER
from effortbook.operators.ordered import OrderedGroups
from effortbook.operators.projects import (
    build_projects_with_activity_year,
    enrich_projects,
    drop_label_lists,
)
from effortbook.operators.resets import timespent_table
from effortbook.schemas import ISSUE_KEY, SNAPSHOT, TIME_ITEM
from effortbook.workspace import materialize

PAGE_SIZE = 1_000
ORDERED_LISTS = ("time", "kpi", "metadata")
_PAGE_KEY = [*ISSUE_KEY, "page_offset"]

# Optional column groups of the wide project table.
COLUMN_GROUPS = ("metadata", "labels", "kpis", "tasks")


class ProjectModel(NamedTuple):
    """The wide project table and its five child tables."""

    projects: DataFrame
    timespent: DataFrame
    tasks: DataFrame
    kpis: DataFrame
    metadata: DataFrame
    labels: DataFrame


def _union_list_items(
    issues: DataFrame, notes: DataFrame, zone: str, kpis: Kpis
) -> DataFrame:
    """Union time, KPI and metadata items into one row per item, with sort keys and a struct column per list."""
    time_items = timespent_table(issues, notes, zone).selectExpr(
        *ISSUE_KEY,
        *NOTE_ORDER,
        "'time' AS list_name",
        f"{struct(TIME_ITEM.names)} AS time_item",
    )
    is_kpi = is_one_of("name", kpis.names)
    commands = extract_commands(
        issues, notes, [*kpis.commands, *METADATA_COMMANDS], kpis.ignore_case
    )
    if kpis.ignore_case:
        commands = commands.where(
            f"{is_kpi} OR {has_command('line', METADATA_COMMANDS)}"
        )
    command_items = commands.selectExpr(
        *ISSUE_KEY,
        *ITEM_ORDER,
        f"IF({is_kpi}, 'kpi', 'metadata') AS list_name",
        f"IF({is_kpi}, {struct(kpi_columns(zone))}, NULL) AS kpi_item",
        f"IF({is_kpi}, NULL, {struct(metadata_columns(zone))}) AS metadata_item",
    )
    return union_by_name(command_items, time_items)


def _collect_sorted_lists(items: DataFrame, page_keys: Sequence[str]) -> DataFrame:
    """Collect the three sorted lists per page. Repartition first, as map-side collection does not shrink the shuffle."""
    list_exprs = (
        f"""sort_array(collect_list(struct({", ".join(ITEM_ORDER)}, {name}_item AS item))
            FILTER (WHERE list_name = '{name}')).item AS {name}_list"""
        for name in ORDERED_LISTS
    )
    return items.repartition(*page_keys).groupBy(*page_keys).agg(*exprs(*list_exprs))


def nest_projects(
    issues: DataFrame,
    notes: DataFrame,
    zone: str = LOCAL_ZONE,
    page_size: int = PAGE_SIZE,
    kpis: Kpis = STANDARD_KPIS,
) -> DataFrame:
    """Build nested records for all issues, with at most `page_size` items per list in each record.

    Most issues fit on one page, and their items are shuffled once. Only larger issues need row numbering first.
    First pages are partitioned by issue, like the headers, so joining the two needs no extra shuffle.
    """
    items = materialize(_union_list_items(issues, notes, zone, kpis))
    large_issue_keys = build_key_set(
        materialize(items.groupBy(*ISSUE_KEY).count().where(f"count > {page_size:d}")),
        ISSUE_KEY,
    )
    numbered_items = OrderedGroups.of(
        semi_join(items, large_issue_keys), [*ISSUE_KEY, "list_name"], ITEM_ORDER
    ).scan({"position": "1"})
    paged_items = numbered_items.rows.selectExpr(
        "*", f"(position - 1) DIV {page_size:d} * {page_size:d} AS page_offset"
    )
    first_pages = _collect_sorted_lists(
        union_by_name(
            anti_join(items, large_issue_keys),
            paged_items.where("page_offset = 0").select(*items.columns),
        ),
        ISSUE_KEY,
    )
    header_records = (
        build_projects_with_activity_year(issues, notes, zone)
        .join(first_pages, ISSUE_KEY, "full")
        .selectExpr("*", "0L AS page_offset")
    )
    list_cols = [f"{name}_list" for name in ORDERED_LISTS]
    output_exprs = (
        f"coalesce({name}, array()) AS {name}" if name in list_cols else name
        for name in SNAPSHOT.names
    )
    return union_by_name(
        header_records,
        _collect_sorted_lists(paged_items.where("page_offset > 0"), _PAGE_KEY),
    ).selectExpr(*output_exprs)


def extract_snapshot_headers(snapshot: DataFrame) -> DataFrame:
    """Return one row per project with its scalar columns and label lists."""
    return snapshot.where("page_offset = 0").drop(
        "page_offset", *(f"{name}_list" for name in ORDERED_LISTS)
    )


def explode_snapshot_list(snapshot: DataFrame, list_name: str) -> DataFrame:
    """Explode the `time`, `kpi` or `metadata` list into one row per item, with a 1-based `position`."""
    items = snapshot.selectExpr(
        *ISSUE_KEY, "page_offset", f"posexplode({list_name}_list) AS (on_page, item)"
    )
    return items.selectExpr(
        *ISSUE_KEY, "page_offset + on_page + 1 AS position", "item.*"
    )


def explode_all_lists(snapshot: DataFrame) -> DataFrame:
    """Explode all three lists in one pass into a common schema of `name`, `amount`, `text` and `time`."""
    fields_by_list = {
        "time": (
            "item.spender",
            "item.timespent_s",
            "CAST(NULL AS STRING)",
            "item.time_spentat",
        ),
        "kpi": (
            "item.kpi_name",
            "item.kpi_value",
            "CAST(NULL AS STRING)",
            "item.time_kpi",
        ),
        "metadata": (
            "item.metadata_name",
            "CAST(NULL AS BIGINT)",
            "item.metadata_value",
            "item.time_metadata",
        ),
    }
    list_exprs = (
        f"""transform({list_name}_list, (item, on_page) -> struct(
            '{list_name}' AS list_name, page_offset + on_page + 1 AS position,
            {name} AS name, {amount} AS amount, {text} AS text, {time} AS time))"""
        for list_name, (name, amount, text, time) in fields_by_list.items()
    )
    return snapshot.selectExpr(*ISSUE_KEY, f"inline(concat({', '.join(list_exprs)}))")


def summarize_snapshot(snapshot: DataFrame) -> DataFrame:
    """Summarize each project: label lists, item counts, total logged time, and first and last person to log time."""
    time_page_offset = "IF(size(time_list) > 0, page_offset, NULL)"
    page_seconds = f"aggregate(time_list.timespent_s, {to_wide_decimal('0')}, (so_far, spent) -> so_far + coalesce(spent, 0))"
    totals = snapshot.groupBy(*ISSUE_KEY).agg(
        *exprs(
            *(f"sum(size({name}_list)) AS {name}_items" for name in ORDERED_LISTS),
            f"{total(page_seconds)} AS time_items_s",
            f"min_by(try_element_at(time_list.spender, 1), {time_page_offset}) AS first_spender",
            f"max_by(try_element_at(time_list.spender, -1), {time_page_offset}) AS last_spender",
        )
    )
    headers = extract_snapshot_headers(snapshot).selectExpr(
        *ISSUE_KEY, "title", "state", "year", *LABEL_LISTS.values()
    )
    return headers.join(totals, ISSUE_KEY)


def _concat_metadata(snapshot: DataFrame) -> DataFrame:
    """Concatenate metadata within pages, then across them, so only one string per page and kind is shuffled."""
    items_by_kind = {
        kind: f"filter(metadata_list, item -> item.metadata_name = '{kind}')"
        for kind in METADATA_NAMES
    }
    concat_exprs = (
        f"IF(size({items_by_kind[kind]}) > 0, array_join({items_by_kind[kind]}.metadata_value, ','), NULL) AS {kind}"
        for kind in items_by_kind
    )
    return concat_metadata_pages(
        snapshot.selectExpr(*_PAGE_KEY, *concat_exprs), "page_offset"
    )


def build_project_model(
    snapshot: DataFrame,
    without: Collection[str] = (),
    flags: bool = False,
    kpis: Kpis = STANDARD_KPIS,
) -> ProjectModel:
    """Build the six analysis tables from a snapshot.

    If `flags` is set, the project table gets a flag column for every free-form label and task. `without`
    lists the `COLUMN_GROUPS` to exclude from that table.
    """
    unknown_groups = set(without) - set(COLUMN_GROUPS)
    if unknown_groups:
        raise ValueError(
            f"Cannot leave out {sorted(unknown_groups)}; the column groups are {', '.join(COLUMN_GROUPS)}."
        )
    headers = extract_snapshot_headers(snapshot)
    kpi_items = explode_snapshot_list(snapshot, "kpi")
    projects = enrich_projects(
        headers,
        None if "metadata" in without else _concat_metadata(snapshot),
        (
            None
            if "kpis" in without
            else pivot_kpis(kpi_items, "kpi_name", "kpi_value", kpis.names)
        ),
        tasks="tasks" not in without,
    )
    if flags:
        projects = with_all_flags(
            projects,
            headers,
            [kind for kind in ("label", "task") if f"{kind}s" not in without],
        )
    return ProjectModel(
        projects=drop_label_lists(projects),
        timespent=explode_snapshot_list(snapshot, "time").drop("position"),
        tasks=tasks_table(headers),
        kpis=kpi_items.drop("position"),
        metadata=explode_snapshot_list(snapshot, "metadata").drop("position"),
        labels=labels_table(headers),
    )
