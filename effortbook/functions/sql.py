"""Helpers for safely embedding Python values and identifiers in Spark SQL expressions."""

import re
from collections.abc import Iterable
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Matches single quotes, backslashes, control characters and the `${` that triggers Spark variable substitution.
_ESCAPE_PATTERN = re.compile(r"['\\\x00-\x1f]|\$(?=\{)")


def literal(value: str | int | date | datetime) -> str:
    """Render `value` as an escaped SQL literal. Timezone-aware datetimes are converted to UTC."""
    if isinstance(value, str):
        return (
            "'"
            + _ESCAPE_PATTERN.sub(lambda match: f"\\u{ord(match.group()):04x}", value)
            + "'"
        )
    if isinstance(value, datetime):
        utc = (
            value.astimezone(timezone.utc).replace(tzinfo=None)
            if value.tzinfo
            else value
        )
        return f"TIMESTAMP_NTZ'{utc.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    return f"{value:d}L"


def is_one_of(value: str, choices: Iterable[str | int]) -> str:
    """Build an `IN` predicate for `value`, or `false` if `choices` is empty."""
    in_list = ", ".join(map(literal, choices))
    return f"{value} IN ({in_list})" if in_list else "false"


def decode(value: str, mapping: dict[str, int]) -> str:
    """Look up `value` in a small inlined `mapping`, returning null if the key is missing."""
    pairs = ", ".join(
        f"{literal(key)}, {literal(mapped_value)}"
        for key, mapped_value in mapping.items()
    )
    return f"try_element_at(map({pairs}), {value})"


def struct(columns: Iterable[str]) -> str:
    """Build a struct of `columns`. Structs compare field by field; nulls sort first and compare equal."""
    return f"struct({', '.join(columns)})"


def identifier(name: str) -> str:
    """Quote a column name so that dots, spaces and keywords are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def to_wide_decimal(value: str) -> str:
    """Cast an integer to `DECIMAL(38, 0)` so that it can be summed without overflow."""
    return f"CAST({value} AS DECIMAL(38, 0))"


def try_to_long(value: str) -> str:
    """Cast a wide decimal to `BIGINT`, or null if it exceeds 64 bits."""
    return f"try_cast({value} AS BIGINT)"


def exact_sum(value: str) -> str:
    """Sum integers without intermediate overflow. The result is null if there are no values or it exceeds 64 bits."""
    return try_to_long(f"sum({to_wide_decimal(value)})")


def wide_sum(value: str) -> str:
    """Sum integers as `DECIMAL(38, 0)`, defaulting to 0 if there are no values."""
    return f"coalesce(sum({to_wide_decimal(value)}), 0)"


def total(value: str, condition: str | None = None) -> str:
    """Sum `value` like `exact_sum`, with an optional row filter, but default to 0 if there are no values."""
    return try_to_long(
        wide_sum(f"IF({condition}, {value}, NULL)" if condition else value)
    )


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL strings to Columns for `agg` and other methods that do not accept expression strings."""
    return [expr(expression) for expression in expressions]
