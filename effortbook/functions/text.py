"""String functions whose semantics differ from Spark's built-in `trim`, `lower` and `cast`."""

import string

from effortbook.functions.sql import literal

# Matches from the first to the last non-whitespace character (Unicode-aware).
_TRIMMED_TEXT_PATTERN = literal(r"(?sU)\S(?:.*\S)?")


def strip(text: str) -> str:
    """Strip leading and trailing Unicode whitespace from `text`."""
    return f"regexp_extract({text}, {_TRIMMED_TEXT_PATTERN}, 0)"


def ascii_lower(text: str) -> str:
    """Lowercase the ASCII letters in `text`, leaving other characters unchanged."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def matches(text: str, pattern: str) -> str:
    """Check whether `text` fully matches a Java regex."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def parse_integer(text: str) -> str:
    """Parse optionally signed ASCII digits as a 64-bit integer, or null for any other input."""
    return f"IF({matches(text, '[+-]?[0-9]+')}, try_cast({text} AS BIGINT), NULL)"


def is_address(text: str) -> str:
    """Check whether `text` looks like an email address: no whitespace and exactly one `@` between non-empty parts."""
    return matches(text, r"(?U)[^\s@]++@[^\s@]++")
