"""Test approximate queries against exact counts and ranks."""

from collections import defaultdict
from datetime import timedelta

import pytest

from effortbook.queries.management import approx_active_staff, approx_booking_delays
from effortbook.queries.plain_sql import render_plain_sql
from effortbook.queries.relations import approx_customer_reach
from tests.support import collect_rows, run_sql


@pytest.fixture(params=["sample_data", "hostile_data"])
def folder(request):
    return request.getfixturevalue(request.param)


def approx_counts(counts):
    return pytest.approx(counts, rel=0.05, abs=2)


def test_customer_reach(spark, folder):
    reach_sql = f"""SELECT ['unit_year', 'unit', 'year', 'all'][grouping(top, year1) + 1],
            top, year1, count(DISTINCT address)
        FROM (SELECT *, coalesce(unit1, 'Unknown') AS top FROM ({render_plain_sql("project_dimensions")}))
        JOIN ({render_plain_sql("customer_projects")}) USING (project_id, iid) GROUP BY CUBE (top, year1)"""
    exact_counts = {row[:3]: row[3] for row in run_sql(folder, reach_sql)[1]}
    assert {
        row[:3]: row[3] for row in collect_rows(approx_customer_reach(spark, folder))
    } == approx_counts(exact_counts)


def test_active_staff(spark, folder):
    entries_by_day = defaultdict(list)
    entries_sql = f"""SELECT local_time::DATE, author, project_id, iid
        FROM ({render_plain_sql("entries_with_resets")}) WHERE seconds > 0"""
    for day, *entry in run_sql(folder, entries_sql)[1]:
        entries_by_day[day].append(tuple(entry))
    actual = collect_rows(approx_active_staff(spark, folder))
    assert sorted(day for day, *_ in actual) == sorted(entries_by_day)
    for day, *estimates in actual:
        window = [
            entry
            for days_back in range(30)
            for entry in entries_by_day.get(day - timedelta(days_back), [])
        ]
        assert estimates == approx_counts(
            [
                len({entry[0] for entry in window} - {None}),
                len({entry[1:] for entry in window}),
            ]
        )


def test_booking_delays(spark, folder):
    created_date_expr = (
        "(created_at AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Helsinki')::DATE"
    )
    delays_sql = f"""SELECT unit, year({created_date_expr}), list({created_date_expr} - spent_on) FROM ({render_plain_sql("time_entries")})
        JOIN ({render_plain_sql("ledger_dimensions")}) USING (project_id, iid) WHERE spent_on IS NOT NULL GROUP BY ALL"""
    delays_by_group = {
        (unit, year): delays for unit, year, delays in run_sql(folder, delays_sql)[1]
    }
    actual = collect_rows(approx_booking_delays(spark, folder))
    assert sorted(row[:3] for row in actual) == sorted(
        (*group, len(delays)) for group, delays in delays_by_group.items()
    )
    for unit, year, count, *quantiles in actual:
        delays = delays_by_group[unit, year]
        assert quantiles == sorted(quantiles) and set(quantiles) <= set(delays)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                sum(delay < estimate for delay in delays)
                <= (probability + 0.005) * count + 1
            )
            assert (
                sum(delay <= estimate for delay in delays)
                >= (probability - 0.005) * count - 1
            )
