"""Ledger CSV I/O, for this library's own format and for archived files with any column layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from effortbook.functions.text import matches
from effortbook.functions.times import parse_instant
from effortbook.operators.joins import lookup
from effortbook.schemas import BOOLEAN, LEDGER, LONG, TIMESTAMP
from effortbook.sources.csv_records import split_fields, read_records, split_records
from effortbook.sources.releases import (
    current_release,
    writer_with_success_marker,
    publish_release,
)
from effortbook.workspace import write_through

# Quotes are escaped by doubling, and leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
LEDGER_FORMAT = {
    **CSV_DIALECT,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS'+00:00'",
}

# Null is written as an empty field and an empty string as `""`. The reader distinguishes them only if
# `nullValue` is set to something else, so use a sentinel made of Unicode noncharacters.
_NULL_SENTINEL = chr(0xFFFE) + chr(0xFFFF)

# An archived file belongs to a single tracker and has no note IDs.
ARCHIVE_FIELDS = [
    field for field in LEDGER if field.name not in ("project_id", "note_id")
]


def write_ledger(ledger_df: DataFrame, path: str, schema: StructType = LEDGER) -> None:
    """Write the ledger as CSV files with a header and UTC offsets, superseding the previous release."""
    publish_release(
        ledger_df.sparkSession,
        path,
        writer_with_success_marker(ledger_df.select(*schema.names))
        .options(**LEDGER_FORMAT)
        .csv,
    )


def read_ledger_folder(
    spark: SparkSession, folder: str, schema: StructType = LEDGER
) -> DataFrame:
    """Read a folder of files in `LEDGER_FORMAT`. Fails on a mismatched header or a malformed value."""
    strict_options = {
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "nullValue": _NULL_SENTINEL,
    }
    return (
        spark.read.schema(schema).options(**LEDGER_FORMAT, **strict_options).csv(folder)
    )


def read_ledger(
    spark: SparkSession, path: str, schema: StructType = LEDGER
) -> DataFrame:
    """Read back exactly the rows that `write_ledger` wrote. Fails on a mismatched header or a malformed value."""
    return read_ledger_folder(spark, current_release(spark, path), schema)


def _unquote(cell: str) -> str:
    return f"""IF(startswith({cell}, '"') AND endswith({cell}, '"'),
        replace(substring({cell}, 2, length({cell}) - 2), '""', '"'), {cell})"""


def _cast_cell(cell: str, data_type: DataType) -> str:
    if data_type == LONG:
        return f"IF({matches(cell, '-?[0-9]+(?:[.]0)?')}, try_cast(substring_index({cell}, '.', 1) AS BIGINT), NULL)"
    if data_type == TIMESTAMP:
        return parse_instant(cell, separator=" ")
    if data_type == BOOLEAN:
        return f"IF({matches(cell, '(?i)true|false')}, CAST({cell} AS BOOLEAN), NULL)"
    return f"nullif({cell}, '')"


def _header_layout_columns(header: str) -> list[str]:
    """Return SQL for the column count (`width`) and the indices of known columns (`places`) in a `header` array."""
    index_exprs = ", ".join(
        f"CAST(array_position({header}, '{field.name}') AS INT) - 1"
        for field in ARCHIVE_FIELDS
    )
    return [f"size({header}) AS width", f"array({index_exprs}) AS places"]


def _parse_header(record: str) -> str:
    return f"transform({split_fields(record)}, cell -> {_unquote('cell')})"


def _split_file_contents(files_df: DataFrame) -> DataFrame:
    """Split files into records before the shuffle, then rebalance so that no large file is parsed by a single task."""
    return (
        files_df.selectExpr(
            "project_id",
            "file_name",
            f"explode(array({split_records('content')})) AS records",
        )
        .selectExpr("*", f"{_parse_header('try_element_at(records, 1)')} AS header")
        .selectExpr(
            "project_id", "file_name", "records", *_header_layout_columns("header")
        )
        .selectExpr("* EXCEPT (records)", "posexplode(records) AS (record_no, record)")
        .where("record_no > 0")
        .hint("rebalance", "project_id", "record_no")
    )


def _join_headers(records_df: DataFrame) -> DataFrame:
    headers_df = records_df.where("record_no = 0").selectExpr(
        "file_name", f"{_parse_header('record')} AS header"
    )
    return lookup(
        records_df.where("record_no > 0"),
        headers_df.selectExpr("file_name", *_header_layout_columns("header")),
        ["file_name"],
    )


def parse_ledger_files(files_df: DataFrame) -> DataFrame:
    """Parse archived ledgers into typed records using each file's header, with a `reason` for invalid records.

    `files_df` has a `project_id`, a `file_name` and either the full `content` of each file, or the records
    returned by `read_ledger_archive`.
    """
    lineage_cols = [
        "project_id",
        "file_name",
        "CAST(record_no AS BIGINT) AS record_no",
        "record",
    ]
    return (
        (
            _split_file_contents(files_df)
            if "content" in files_df.columns
            else _join_headers(files_df)
        )
        .selectExpr("*", f"explode(array({split_fields('record')})) AS cells")
        .selectExpr(
            *lineage_cols,
            "size(cells) = width AS is_whole",
            *(
                f"{_unquote(f'get(cells, places[{i}])')} AS {field.name}"
                for i, field in enumerate(ARCHIVE_FIELDS)
            ),
        )
        .selectExpr(
            *lineage_cols,
            "is_whole",
            *(f"{_cast_cell(f.name, f.dataType)} AS {f.name}" for f in ARCHIVE_FIELDS),
        )
        .selectExpr(
            "* EXCEPT (is_whole)",
            """CASE WHEN NOT is_whole THEN 'wrong number of fields'
                WHEN iid IS NULL THEN 'unreadable iid'
                WHEN time IS NULL THEN 'unreadable time' END AS reason""",
        )
    )


def valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid typed ledger rows from `parse_ledger_files`, including duplicates."""
    return parsed_df.where("reason IS NULL").selectExpr(
        "project_id", "record_no", *(f.name for f in ARCHIVE_FIELDS)
    )


def invalid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records to quarantine, with their file name, raw text and rejection reason."""
    return parsed_df.where("reason IS NOT NULL").selectExpr(
        "project_id", "file_name", "record_no", "record", "reason"
    )


def read_ledger_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read archived CSV files for `parse_ledger_files`, using a hash of each file path as a surrogate tracker ID."""
    return write_through(read_records(spark, path)).selectExpr(
        "xxhash64(file_name) AS project_id", "*"
    )
