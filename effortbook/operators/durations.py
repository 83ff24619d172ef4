"""DataFrame conversions between work duration strings and seconds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from effortbook.functions.commands import get_commands_by_name
from effortbook.functions.durations import format_duration, round_to, typed_seconds
from effortbook.operators.commands import extract_note_commands


def normalize_durations(
    df: DataFrame, text_col: str, into: str = "seconds", direction: str | None = None
) -> DataFrame:
    """Add `text_col` parsed as seconds, negated where the `direction` column equals `subtracted`."""
    seconds = typed_seconds(text_col)
    if direction:
        seconds = f"try_multiply({seconds}, IF({direction} = 'subtracted', -1, 1))"
    return df.withColumn(into, expr(seconds))


def format_durations(
    df: DataFrame, seconds_col: str, into: str = "text", rounding: int | None = None
) -> DataFrame:
    """Add the integer `seconds_col` as a duration string, first rounded to a multiple of `rounding` if given."""
    with_seconds = df.withColumn(
        into, expr(round_to(seconds_col, rounding) if rounding else seconds_col)
    )
    return with_seconds.withColumn(into, expr(format_duration(into)))


def summarize_duration_formats(notes: DataFrame) -> DataFrame:
    """Return each distinct `timesaved` string in the notes with its usage count and parsed seconds."""
    timesaved = extract_note_commands(notes, get_commands_by_name("timesaved"))
    return normalize_durations(
        timesaved.groupBy(expr("written AS text")).agg(expr("count(*) AS uses")), "text"
    )
