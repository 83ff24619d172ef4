"""Derive dimensions and flags from labels. Everything is computed per issue row, without a shuffle.

The outputs intentionally differ in how they handle multiple labels in one scope: the ledger joins them
with `-`, the project model with `+`, and timesheets charge the last one.
"""

import itertools
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from effortbook.functions.labels import (
    DEFAULT_LABEL_KIND,
    is_malformed,
    label_kind,
    label_value,
    label_values,
)
from effortbook.functions.sql import identifier, literal
from effortbook.schemas import ISSUE_KEY

# Maps each label kind to its array column in a project record.
LABEL_LISTS = {
    "unit": "unit_list",
    "size": "size_list",
    "funding": "funding_list",
    "status": "status_list",
    "task": "task_list",
    "imp": "importance_list",
    DEFAULT_LABEL_KIND: "label_list",
}

LEDGER_UNIT = f"array_join({label_values('labels', 'unit')}, '-') AS unit"
LEDGER_FUNDING = f"coalesce(nullif(array_join({label_values('labels', 'funding')}, '-'), ''), 'Unknown') AS funding"
LEDGER_STATUS = f"array_join({label_values('labels', 'status')}, '-') AS status"
TIMESHEET_FUNDING = (
    f"coalesce(try_element_at({label_values('labels', 'funding')}, -1), 'unknown')"
)


def classify_labels(issues: DataFrame) -> DataFrame:
    """Return one row per label with its position, kind, value and a `malformed` flag."""
    return (
        issues.selectExpr(*ISSUE_KEY, "posexplode(labels) AS (label_index, label)")
        .where("label IS NOT NULL")
        .selectExpr(
            *ISSUE_KEY,
            "label_index + 1 AS position",
            f"{label_kind('label')} AS kind",
            "label",
        )
        .selectExpr(
            "* EXCEPT (label)",
            f"{label_value('label', 'kind')} AS value",
            f"{is_malformed('label')} AS malformed",
        )
    )


def with_label_lists(issues: DataFrame) -> DataFrame:
    """Add an array column of values for each label kind."""
    return issues.selectExpr(
        "*",
        *(
            f"{label_values('labels', kind)} AS {name}"
            for kind, name in LABEL_LISTS.items()
        ),
    )


def ledger_dimensions(issues: DataFrame) -> DataFrame:
    """Return each issue's ledger unit, funding and status, and its timesheet funding source."""
    return issues.selectExpr(
        *ISSUE_KEY,
        LEDGER_UNIT,
        LEDGER_FUNDING,
        LEDGER_STATUS,
        f"{TIMESHEET_FUNDING} AS timesheet_funding",
    )


def extract_timesheet_funding(issues: DataFrame) -> DataFrame:
    """Return the `funding` source that timesheets charge for each issue."""
    return issues.selectExpr(*ISSUE_KEY, f"{TIMESHEET_FUNDING} AS funding")


def tasks_table(projects: DataFrame) -> DataFrame:
    """Explode `task_list` into one row per project and task label."""
    return projects.selectExpr(*ISSUE_KEY, "explode(task_list) AS task")


def labels_table(projects: DataFrame) -> DataFrame:
    """Explode `label_list` into one row per project and free-form label."""
    return projects.selectExpr(*ISSUE_KEY, "explode(label_list) AS label_name")


def _with_flags(
    projects: DataFrame, array_col: str, columns: Mapping[str, str]
) -> DataFrame:
    flags = (
        f"IF(array_contains({array_col}, {literal(value)}), true, NULL) AS {identifier(column)}"
        for value, column in columns.items()
    )
    return projects.selectExpr("*", *flags)


def pivot_labels(projects: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add a true-or-null column for each free-form label in `columns`, a map of label to column name."""
    return _with_flags(projects, "label_list", columns)


def pivot_tasks(projects: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add a true-or-null column for each task in `columns`, a map of task to column name."""
    return _with_flags(projects, "task_list", columns)


def with_task_summary(projects: DataFrame) -> DataFrame:
    """Add `task`: the project's tasks as a comma-separated string, or null if it has none."""
    return projects.selectExpr(
        "*", "IF(size(task_list) > 0, array_join(task_list, ','), NULL) AS task"
    )


def generate_flag_names(
    values: Iterable[str], prefix: str, existing_names: Iterable[str]
) -> dict[str, str]:
    """Map each value to a unique lowercase column name, resolving collisions with `prefix`, then a numeric suffix."""
    used = {"", *(name.lower() for name in existing_names)}
    names = {}
    for value in dict.fromkeys(values):
        sanitized = re.sub(r"\W", "_", value.lower())
        numbered = (f"{prefix}_{sanitized}_{suffix}" for suffix in itertools.count(2))
        candidates = itertools.chain([sanitized, f"{prefix}_{sanitized}"], numbered)
        names[value] = next(name for name in candidates if name not in used)
        used.add(names[value])
    return names


class TooManyFlagsError(ValueError):
    """Raised when the number of distinct free-form labels or tasks exceeds the column limit."""


def with_all_flags(
    projects: DataFrame,
    headers: DataFrame,
    kinds: Iterable[str] = ("label", "task"),
    max_columns: int = 10_000,
) -> DataFrame:
    """Add a flag column for every free-form label and task in the label lists of `headers`.

    To limit table width, raises `TooManyFlagsError` if a kind has more than `max_columns` distinct values.
    """
    for kind in kinds:
        value_rows = (
            headers.selectExpr(f"explode({kind}_list) AS value")
            .distinct()
            .take(max_columns + 1)
        )
        if len(value_rows) > max_columns:
            raise TooManyFlagsError(
                f"Over {max_columns:,} {kind}s cannot each have a column. Use {kind}s_table."
            )
        flag_names = generate_flag_names(
            sorted(row.value for row in value_rows), kind, projects.columns
        )
        projects = _with_flags(projects, f"{kind}_list", flag_names)
    return projects
