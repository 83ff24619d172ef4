"""Test that each query with a plain SQL equivalent returns the same results as that SQL."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from effortbook.queries.catalogue import QUERIES
from effortbook.queries.plain_sql import has_plain_sql, render_plain_sql
from tests.support import (
    assert_same_rows,
    make_issue,
    make_note,
    get_physical_plan,
    collect_rows,
    run_sql,
    write_tables,
)

QUERIES_WITH_SQL = [name for name in QUERIES if has_plain_sql(name)]
FORBIDDEN_OPERATORS_PATTERN = (
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
)


def compare(spark, folder, name):
    columns, expected = run_sql(folder, render_plain_sql(name))
    result = QUERIES[name](spark, folder)
    assert expected, "the tables do not exercise this query"
    assert result.columns == columns
    assert_same_rows(collect_rows(result), expected)
    assert not re.search(FORBIDDEN_OPERATORS_PATTERN, get_physical_plan(result))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample_data, name):
    compare(spark, sample_data, name)


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_data(spark, hostile_data, name):
    compare(spark, hostile_data, name)


@pytest.mark.parametrize(
    "name",
    ["annual_impact", "full_refresh", "timesheet_person_month", "stream_status_board"],
)
def test_matches_sql_on_empty_tables(spark, tmp_path, name):
    folder = write_tables(tmp_path)
    assert_same_rows(
        collect_rows(QUERIES[name](spark, folder)),
        run_sql(folder, render_plain_sql(name))[1],
    )


@pytest.mark.parametrize(
    "name",
    ["ledger_build", "annual_report", "project_json_exchange", "stream_time_entries"],
)
def test_matches_sql_on_extreme_dates(spark, tmp_path, name):
    days = [
        "0024-02-29",
        "0202-12-31",
        "1582-10-10",
        "1900-01-01",
        "2023-01-01",
        "2023-12-31",
        "9999-12-31",
    ]
    notes = [
        make_note(n, 1, "2021-06-01", f"added 1h of time spent at {day}")
        for n, day in enumerate(days)
    ]
    compare(
        spark,
        write_tables(tmp_path, issues=[make_issue(1, labels=["Unit::A"])], notes=notes),
        name,
    )


@pytest.mark.parametrize(
    "name",
    ["ledger_build", "project_model", "annual_report", "stream_issue_time_totals"],
)
def test_write_plans_have_no_python_udfs_or_cartesian_products(
    spark, hostile_data, monkeypatch, name
):
    plans, dataframe_cls = [], type(spark.range(0))
    original_init = DataFrameWriter.__init__
    original_checkpoint = dataframe_cls.checkpoint

    def record_plan(df):
        plans.append(get_physical_plan(df))
        return df

    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda writer, df: original_init(writer, record_plan(df)),
    )
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: original_checkpoint(record_plan(df))
    )
    QUERIES[name](spark, hostile_data)
    assert len(plans) > 2 and not re.search(FORBIDDEN_OPERATORS_PATTERN, "".join(plans))
