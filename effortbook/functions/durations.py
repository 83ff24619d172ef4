"""Conversion between seconds and work duration strings such as `1w 2d` or `1.5h`."""

import string

from effortbook.conventions import UNIT_SECONDS
from effortbook.functions.sql import decode, literal

# A user-entered duration term: a maximal run of numeric characters, optional spaces, and a one- or two-letter unit.
_TYPED_TERM = literal(r"(?<![0-9.-])([0-9.-]++) *+([A-Za-z]{1,2})")

# A duration term in a tracker-generated time entry: integer amounts only.
_BOOKED_TERM = literal("[0-9]++[a-z]{1,2}")


def unit_seconds(unit: str) -> str:
    """Return the number of seconds in a unit such as `h`, or null for an unknown unit."""
    return decode(unit, UNIT_SECONDS)


def typed_seconds(text: str) -> str:
    """Parse a user-entered duration to seconds, or null if it has no terms, has an invalid term or overflows.

    Text between terms is ignored. Terms are summed left to right in double precision and the result
    is truncated toward zero, so `4.1h` is 14759.
    """
    terms = f"""zip_with(
        regexp_extract_all({text}, {_TYPED_TERM}, 1),
        regexp_extract_all({text}, {_TYPED_TERM}, 2),
        (amount, unit) -> try_cast(amount AS DOUBLE) * {unit_seconds("unit")})"""
    return f"""aggregate(
        {terms},
        IF({text} RLIKE {_TYPED_TERM}, 0D, NULL),
        (so_far, term) -> so_far + term,
        so_far -> IF(so_far < power(2, 63), try_cast(so_far AS BIGINT), NULL))"""


def parse_booked_seconds(text: str) -> str:
    """Parse the integer duration terms in `text` to exact seconds, or null on an unknown unit or overflow."""
    amount = f"try_cast(trim(TRAILING '{string.ascii_lowercase}' FROM term) AS BIGINT)"
    unit = f"trim(LEADING '{string.digits}' FROM term)"
    return f"""aggregate(
        regexp_extract_all({text}, {_BOOKED_TERM}, 0),
        0L,
        (so_far, term) -> try_add(so_far, try_multiply({amount}, {unit_seconds(unit)})))"""


def round_to(seconds: str, step: int) -> str:
    """Round `seconds` to a multiple of `step`, using half-even rounding in exact integer arithmetic."""
    remainder = f"pmod({seconds}, {step:d}L)"
    quotient = f"(try_subtract({seconds}, {remainder}) DIV {step:d})"
    return f"try_multiply({quotient} + IF(2 * {remainder} + pmod({quotient}, 2) > {step:d}, 1, 0), {step:d})"


def format_duration(seconds: str) -> str:
    """Format `seconds` as a duration such as `1d1h2m`. Null stays null; zero or less gives an empty string."""
    parts, remainder = [], seconds
    for unit, seconds_per_unit in UNIT_SECONDS.items():
        parts.append(
            f"IF({remainder} < {seconds_per_unit}, '', concat({remainder} DIV {seconds_per_unit}, '{unit}'))"
        )
        remainder = f"{remainder} % {seconds_per_unit}"
    return f"concat({', '.join(parts)})"
