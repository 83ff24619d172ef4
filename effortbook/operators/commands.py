"""Extract KPI, metadata and custom command lines from descriptions and notes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from effortbook.conventions import LOCAL_ZONE
from effortbook.functions.commands import (
    KPI_COMMANDS,
    KPI_NAMES,
    METADATA_COMMANDS,
    METADATA_NAMES,
    NUMBER_PARSERS,
    STANDARD_KPIS,
    TEXT_TYPES,
    Command,
    Kpis,
    extract_argument,
    has_command,
    extract_kpi_values,
    starts_with_tag,
)
from effortbook.functions.sql import exact_sum, exprs, is_one_of, literal
from effortbook.functions.text import ascii_lower, strip
from effortbook.functions.times import to_local
from effortbook.operators.joins import semi_join
from effortbook.operators.notes import (
    NOTE_ORDER,
    may_have_duplicates,
    deduplicate_notes,
)
from effortbook.schemas import ISSUE_KEY

# Sorts an issue's items in the order written. Description items have null note columns, so they sort first.
ITEM_ORDER = [*NOTE_ORDER, "line_no", "item_no"]


def note_kpi_column(name: str, kpis: Kpis = STANDARD_KPIS) -> str:
    """Build the SQL expression for a KPI column, using the last line in `body` that reports the KPI."""
    has_kpi = has_command("body", kpis.commands, kpis.ignore_case)
    return f"IF({has_kpi}, try_element_at({extract_kpi_values('body', name, kpis)}, -1), NULL) AS {name}"


def _explode_lines(df: DataFrame) -> DataFrame:
    source_columns = [*ISSUE_KEY, "note_id", "created_at"]
    exploded = df.selectExpr(
        *source_columns, r"posexplode(split(body, '\n')) AS (line_index, line)"
    )
    return exploded.selectExpr(*source_columns, "line_index + 1 AS line_no", "line")


def parse_commands(
    lines: DataFrame, commands: Sequence[Command], ignore_case: bool = False
) -> DataFrame:
    """Return one row per `line`, matching command and item, with `name`, `item_no` and the item text in `written`.

    `number_value` is set for valid items of type `int` or `time`, and `text_value` for the other
    types. With `ignore_case`, tags and units are matched case-insensitively (ASCII only).
    """
    if not commands:
        raise ValueError("Give at least one command.")
    arguments = ", ".join(
        extract_argument("line", command, ignore_case) for command in commands
    )
    command_name = f"elt(command_no + 1, {', '.join(literal(command.name) for command in commands)})"

    def has_type(*types: str) -> str:
        return is_one_of(
            "command_no",
            [index for index, command in enumerate(commands) if command.type in types],
        )

    items = f"IF({has_type('list')}, split(argument, ','), array(argument))"
    number_text = ascii_lower("written") if ignore_case else "written"
    parse_cases = " ".join(
        f"WHEN {has_type(kind)} THEN {parse(number_text)}"
        for kind, parse in NUMBER_PARSERS.items()
    )
    return (
        lines.where(
            " OR ".join(
                starts_with_tag("line", command, ignore_case) for command in commands
            )
        )
        .selectExpr("*", f"posexplode(array({arguments})) AS (command_no, argument)")
        .where("argument IS NOT NULL")
        .selectExpr("*", f"posexplode({items}) AS (item_index, item)")
        .selectExpr(
            "* EXCEPT (argument, item_index, item)",
            "item_index + 1 AS item_no",
            f"{strip('item')} AS written",
        )
        .selectExpr(
            "*",
            f"{command_name} AS name",
            f"CASE {parse_cases} END AS number_value",
            f"IF({has_type(*TEXT_TYPES)}, written, NULL) AS text_value",
        )
    )


def extract_description_commands(
    issues: DataFrame, commands: Sequence[Command], ignore_case: bool = False
) -> DataFrame:
    """Apply `parse_commands` to issue descriptions, with null for `note_id` and `created_at`."""
    null_columns = [
        "CAST(NULL AS BIGINT) AS note_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS created_at",
    ]
    return parse_commands(
        _explode_lines(
            issues.selectExpr(*ISSUE_KEY, *null_columns, "description AS body")
        ),
        commands,
        ignore_case,
    )


def extract_note_commands(
    notes: DataFrame, commands: Sequence[Command], ignore_case: bool = False
) -> DataFrame:
    """Apply `parse_commands` to notes, whether or not their issue exists, and deduplicate the result."""
    parsed = parse_commands(_explode_lines(notes), commands, ignore_case)
    item_key = ["note_id", "line_no", "command_no", "name", "item_no"]
    return parsed.dropDuplicates(item_key) if may_have_duplicates(notes) else parsed


def extract_commands(
    issues: DataFrame,
    notes: DataFrame,
    commands: Sequence[Command],
    ignore_case: bool = False,
) -> DataFrame:
    """Extract commands from the descriptions and notes of existing issues, scanning each once."""
    note_commands = semi_join(
        extract_note_commands(notes, commands, ignore_case), issues.select(*ISSUE_KEY)
    )
    return extract_description_commands(issues, commands, ignore_case).unionByName(
        note_commands
    )


def extract_unfiltered_commands(
    issues: DataFrame, notes: DataFrame, commands: Sequence[Command]
) -> DataFrame:
    """Like `extract_commands`, but skip the join that drops orphaned notes, for callers that join later."""
    return extract_description_commands(issues, commands).unionByName(
        extract_note_commands(notes, commands)
    )


def kpi_columns(zone: str) -> list[str]:
    """Return the KPI table's select expressions over `extract_commands` output, excluding the issue key."""
    local_time = f"{to_local('created_at', zone)} AS time_kpi"
    return [
        "note_id",
        "line_no",
        "name AS kpi_name",
        "number_value AS kpi_value",
        local_time,
    ]


def metadata_columns(zone: str) -> list[str]:
    """Return the metadata table's select expressions over `extract_commands` output, excluding the issue key."""
    local_time = f"{to_local('created_at', zone)} AS time_metadata"
    return [
        "note_id",
        "line_no",
        "item_no",
        "name AS metadata_name",
        "text_value AS metadata_value",
        local_time,
    ]


def extract_kpis(
    issues: DataFrame,
    notes: DataFrame,
    zone: str = LOCAL_ZONE,
    ignore_case: bool = False,
) -> DataFrame:
    """Return one row per KPI line. Invalid values become null and their rows are kept."""
    return extract_commands(issues, notes, KPI_COMMANDS, ignore_case).selectExpr(
        *ISSUE_KEY, *kpi_columns(zone)
    )


def extract_metadata(
    issues: DataFrame, notes: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return one row per contact, supervisor and summary."""
    return extract_commands(issues, notes, METADATA_COMMANDS).selectExpr(
        *ISSUE_KEY, *metadata_columns(zone)
    )


def pivot_kpis(
    kpis: DataFrame,
    name: str = "name",
    value: str = "number_value",
    kpi_names: Sequence[str] = tuple(KPI_NAMES),
) -> DataFrame:
    """Sum each issue's valid values into one column per KPI, with null if there are none.

    Like an oversized value, a sum that overflows 64 bits becomes null, so one outlier cannot fail the job.
    """
    sums = (
        exact_sum(f"IF({name} = '{kpi}', {value}, NULL)") + f" AS {kpi}"
        for kpi in kpi_names
    )
    return kpis.groupBy(*ISSUE_KEY).agg(*exprs(*sums))


def concat_metadata_pages(pages: DataFrame, order_by: str) -> DataFrame:
    """Concatenate each metadata field across an issue's `pages`, comma-separated and sorted by `order_by`."""
    aggregates = (
        f"listagg({field}, ',') WITHIN GROUP (ORDER BY {order_by}) AS {field}"
        for field in METADATA_NAMES
    )
    return pages.groupBy(*ISSUE_KEY).agg(*exprs(*aggregates))


def pivot_metadata(metadata: DataFrame) -> DataFrame:
    """Pivot each issue's metadata into one column per field, with comma-separated values in the order written.

    Values are pre-aggregated by day, so no single task has to sort all the values of a skewed issue.
    """
    ordered_concat = (
        f"listagg(text_value, ',') WITHIN GROUP (ORDER BY {', '.join(ITEM_ORDER)})"
    )
    aggregates = (
        f"{ordered_concat} FILTER (WHERE name = '{field}') AS {field}"
        for field in METADATA_NAMES
    )
    daily = metadata.groupBy(*exprs(*ISSUE_KEY, "CAST(created_at AS DATE) AS day")).agg(
        *exprs(*aggregates)
    )
    return concat_metadata_pages(daily, "day")


def issue_kpis(issues: DataFrame, notes: DataFrame) -> DataFrame:
    """Extract and pivot the KPIs in all descriptions and notes, ready to join to the issues."""
    return pivot_kpis(extract_unfiltered_commands(issues, notes, KPI_COMMANDS))


def issue_metadata(issues: DataFrame, notes: DataFrame) -> DataFrame:
    """Extract and pivot the metadata in all descriptions and notes, ready to join to the issues."""
    return pivot_metadata(extract_unfiltered_commands(issues, notes, METADATA_COMMANDS))


def note_kpis(issues: DataFrame, notes: DataFrame) -> DataFrame:
    """Return each KPI-reporting note of an existing issue, with a column per KPI holding its last value."""
    kpi_notes = notes.where(has_command("body", KPI_COMMANDS))
    kpi_values = deduplicate_notes(
        kpi_notes, "note_id", *ISSUE_KEY, *map(note_kpi_column, KPI_NAMES)
    )
    return semi_join(kpi_values, issues.select(*ISSUE_KEY)).selectExpr(
        *kpi_values.columns
    )
