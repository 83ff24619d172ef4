"""Record boundary detection for CSV files whose quoted fields may contain line breaks.

A quote opens a field only at its start and closes it only at its end. An unterminated quote is treated as
literal text and affects only one line. `split_records` applies this rule to a whole string, and
`read_records` to files of any size, which are read in parallel.
"""

from pyspark.sql import DataFrame, SparkSession

from effortbook.functions.sql import exprs, literal
from effortbook.operators.joins import union_by_name
from effortbook.operators.ordered import OrderedGroups
from effortbook.workspace import write_through

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_CLOSING_QUOTE = r'"(?=,|\r?\n|\z)'
_FIELD = rf'(?:"{_QUOTED_CONTENT}{_CLOSING_QUOTE})?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"\G(?:\A\x{{FEFF}})?+({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"

# Matches a record whose last quoted field is still open at the end of the line.
_UNTERMINATED_RECORD = rf'(?:(?!"{_QUOTED_CONTENT}\z){_FIELD},)*+"{_QUOTED_CONTENT}\z'


def split_records(content: str) -> str:
    """Return SQL that splits a file's content into records, skipping empty lines."""
    return f"array_remove(regexp_extract_all({content}, {literal(_RECORD)}, 1), '')"


def split_fields(record: str) -> str:
    """Return SQL that splits a record into fields, keeping quotes. Most records have none and use a plain split."""
    quote_aware_split = (
        f"regexp_extract_all(concat(',', {record}), {literal(f',({_FIELD})')}, 1)"
    )
    return f"""IF(contains({record}, '"'), {quote_aware_split}, split({record}, ','))"""


def _matches_prefix(pattern: str) -> str:
    anchored = literal(rf"\A{pattern}")
    return f"(line RLIKE {anchored})"


def _with_open_quotes(lines_df: DataFrame) -> DataFrame:
    """Add `ends_open` to lines with an unescaped quote, flagging records that continue on the next line.

    Each line is parsed as if it started both outside and inside a quoted field. Where the results agree, the
    quote state is known. Every other line preserves or toggles it, so the toggle count determines the rest.
    """
    opens_quote = _matches_prefix(_UNTERMINATED_RECORD)
    reopens_quote = _matches_prefix(f'{_QUOTED_CONTENT}",{_UNTERMINATED_RECORD}')
    lookahead = OrderedGroups.of(lines_df, ["file_name"], ["line_id"]).scan(
        following={"next_closes": _matches_prefix(_QUOTED_CONTENT + _CLOSING_QUOTE)}
    )
    transitions_df = lookahead.rows.selectExpr(
        *lines_df.columns,
        f"next_closes <=> true AND {opens_quote} AS from_outside",
        f"next_closes <=> true AND {reopens_quote} AS from_inside",
    )
    known_state = "IF(from_outside = from_inside, int(from_outside) + flips, NULL)"
    return (
        OrderedGroups.of(transitions_df, ["file_name"], ["line_id"])
        .scan(totals={"flips": "int(from_outside AND NOT from_inside)"})
        .scan(previous={"last_known": known_state})
        .rows.selectExpr(
            *lines_df.columns,
            f"(coalesce({known_state}, last_known, 0) + flips) % 2 = 1 AS ends_open",
        )
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each `record` of the files under `path`, with its `file_name` and zero-based `record_no`."""
    lines_df = write_through(
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
            "_metadata.file_path AS file_name",
            "struct(_metadata.file_block_start, monotonically_increasing_id() AS line) AS line_id",
            r"value || '\n' AS line",
        )
    )
    no_unescaped_quotes = _matches_prefix(rf"{_QUOTED_CONTENT}\z")
    flagged_df = union_by_name(
        _with_open_quotes(lines_df.where(f"NOT {no_unescaped_quotes}")),
        lines_df.where(no_unescaped_quotes),
    )
    numbered_lines = (
        OrderedGroups.of(flagged_df, ["file_name"], ["line_id"])
        .scan(previous={"goes_on": "ends_open"})
        .where(r"goes_on OR line NOT IN ('\n', '\r\n')")
        .scan(totals={"records": "IF(goes_on, 0, 1)"})
    )
    record_expr = r"regexp_replace(listagg(line) WITHIN GROUP (ORDER BY line_id), r'\r?\n\z', '') AS record"
    return numbered_lines.rows.groupBy(
        *exprs("file_name", "records - 1 AS record_no")
    ).agg(*exprs(record_expr))
