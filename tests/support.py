"""Helpers for building small input tables and comparing results. All people and addresses in the tests are fictional."""

import math
import uuid
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from effortbook.schemas import INPUT_TABLES
from effortbook.sources.arrivals import read_file_stream


def parse_timestamp(text):
    """Parse an ISO 8601 string into a datetime."""
    return datetime.fromisoformat(text)


def make_issue(iid, created="2021-01-01", estimate=0, spent=0, assignees=(), **fields):
    """Build a row for the `issues` table."""
    project_id = fields.get("project_id", 1)
    return {
        "issue_id": project_id * 100_000 + iid,
        "project_id": project_id,
        "iid": iid,
        "title": f"Project {iid}",
        "state": "opened",
        "created_at": parse_timestamp(created),
        "updated_at": parse_timestamp(created),
        "time_stats": {"time_estimate": estimate, "total_time_spent": spent},
        "assignees": [{"username": name} for name in assignees],
        "labels": [],
        "description": "",
        **fields,
    }


def make_note(note_id, iid, created, body, author="Ann", **fields):
    """Build a row for the `notes` table."""
    return {
        "note_id": note_id,
        "project_id": 1,
        "iid": iid,
        "created_at": parse_timestamp(created),
        "author": {"name": author, "username": author and author.lower()},
        "body": body,
        **fields,
    }


def make_change_event(event_id, row, updated, deleted=False):
    """Build a change feed event from a row."""
    return {
        **row,
        "event_id": event_id,
        "updated_at": parse_timestamp(updated),
        "is_deleted": deleted,
    }


def _to_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table_name]))


def table(spark, table_name, rows):
    """Create a DataFrame from dicts using the named input table's schema."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), INPUT_TABLES[table_name]
    )


def write_rows(path, table_name, rows):
    """Write rows to a Parquet file using the named input table's schema."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), path)


def write_tables(data_dir, **tables):
    """Write all input tables and return their directory. Tables not provided are written empty."""
    for table_name in INPUT_TABLES:
        write_rows(
            f"{data_dir}/{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def ingest_batch(job, rows, table_name="notes"):
    """Write a new file to the landing directory, run the streaming job on pending input and return its result."""
    landing_dir = f"{job.folder}/landing"
    write_rows(f"{landing_dir}/{uuid.uuid4().hex}.parquet", table_name, rows)
    return job.catch_up(
        read_file_stream(job.spark, landing_dir, INPUT_TABLES[table_name])
    )


def read_rows(data_dir, table_name):
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, statement):
    """Run a SQL statement in DuckDB against the input tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{data_dir}/{table_name}.parquet')"
            )
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def collect_rows(df, *columns):
    """Collect a DataFrame as tuples, optionally selecting columns or SQL expressions first."""
    return [
        tuple(row) for row in (df.selectExpr(*columns) if columns else df).collect()
    ]


def _row_sort_key(row):
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, (int, float)):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(actual, expected):
    """Assert that two lists contain the same rows, ignoring order and comparing floats with a tolerance."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(df):
    """Return the physical plan as a string. After an action, this is the final adaptive (AQE) plan."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        return df._jdf.queryExecution().executedPlan().toString()
