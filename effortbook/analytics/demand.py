"""Demand and effort trends over time, and demand forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from effortbook.conventions import LOCAL_ZONE, WORK_DAY
from effortbook.functions.sketches import distinct_estimate, distinct_sketch
from effortbook.functions.sql import exprs, to_wide_decimal
from effortbook.functions.times import local_date
from effortbook.operators.joins import salted_issue_join
from effortbook.operators.labels import LEDGER_UNIT
from effortbook.operators.notes import parse_entry_notes, extract_time_entries
from effortbook.operators.ordered import fill_months
from effortbook.operators.reports import seconds_per_unit_month
from effortbook.schemas import ISSUE_KEY

# The relative rank error of approx_percentile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000


def rolling_unit_effort(ledger: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return work days per unit and month, with the rolling 12-month total and year-over-year change."""
    window_spec = "PARTITION BY unit ORDER BY month"
    spent_decimal = to_wide_decimal("time_spent")
    return fill_months(
        seconds_per_unit_month(ledger, zone=zone), ["unit"], ["time_spent"]
    ).selectExpr(
        "unit",
        "month",
        f"time_spent / {WORK_DAY} AS days",
        f"double(sum({spent_decimal}) OVER ({window_spec} ROWS 11 PRECEDING)) / {WORK_DAY} AS days_12m",
        f"double({spent_decimal} - lag(time_spent, 12) OVER ({window_spec})) / {WORK_DAY} AS change_d",
    )


def unit_demand_forecast(
    ledger: DataFrame, first_year: int, last_year: int, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Forecast each unit's monthly work days for the year after `last_year` from trend and seasonality.

    The model is a least-squares fit with a shared slope and one intercept per calendar month. Each
    calendar month occurs once a year, so the fit has a closed form: the slope comes from weighting
    values by their mean-centered year, and each intercept from that month's mean. Months without
    work contribute nothing to either sum, so no gap filling is needed.
    """
    if last_year <= first_year:
        raise ValueError("A trend needs at least two years of history.")
    years = range(first_year, last_year + 1)
    mean_year = (first_year + last_year) / 2
    sum_of_squares = 12 * sum((year - mean_year) ** 2 for year in years)
    month_totals = ", ".join(
        f"sum(IF(month(month) = {month}, time_spent, 0D))" for month in range(1, 13)
    )
    fitted = (
        seconds_per_unit_month(ledger, zone=zone)
        .where(f"year(month) BETWEEN {first_year:d} AND {last_year:d}")
        .groupBy("unit")
        .agg(
            expr(
                f"sum((year(month) - {mean_year}D) * time_spent) / {sum_of_squares}D AS yearly_growth"
            ),
            expr(f"array({month_totals}) AS month_totals"),
        )
    )
    forecast_seconds = (
        f"month_total / {len(years)} + yearly_growth * {last_year + 1 - mean_year}D"
    )
    return fitted.selectExpr(
        "*", "posexplode(month_totals) AS (months_on, month_total)"
    ).selectExpr(
        "unit",
        f"make_date({last_year + 1:d}, months_on + 1, 1) AS month",
        f"greatest({forecast_seconds}, 0) / {WORK_DAY} AS forecast_d",
        f"yearly_growth / 12 / {WORK_DAY} AS trend_d",
    )


def approx_active_staff(
    notes: DataFrame, window_days: int = 30, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Estimate distinct active people and projects over the trailing `window_days`, for each day with booked time.

    Entries are pre-aggregated into two sketches per day, so only the sketches are replicated across windows.
    """
    booked_on_expr = (
        f"coalesce(spent_on, {local_date('created_at', zone)}) AS booked_on"
    )
    daily_sketches = (
        parse_entry_notes(notes)
        .where("seconds > 0")
        .groupBy(expr(booked_on_expr))
        .agg(
            *exprs(
                f"{distinct_sketch('author')} AS people",
                f"{distinct_sketch(*ISSUE_KEY)} AS projects",
            )
        )
    )
    agg_exprs = exprs(
        f"{distinct_estimate('people')} AS people",
        f"{distinct_estimate('projects')} AS active_projects",
        "min(days_on) = 0 AS has_entry",
    )
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {window_days - 1:d})) AS days_on"
        )
        .groupBy(expr("date_add(booked_on, days_on) AS day"))
        .agg(*agg_exprs)
        .where("has_entry")
        .drop("has_entry")
    )


def approx_booking_delays(
    issues: DataFrame, notes: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Estimate the p50, p90 and p99 days from work date to booking for dated entries, per unit and year."""
    dated_entries = extract_time_entries(
        parse_entry_notes(notes).where("spent_on IS NOT NULL"), zone
    )
    created_date = local_date("created_at", zone)
    quantiles = f"approx_percentile(datediff({created_date}, spent_on), array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    return (
        salted_issue_join(
            dated_entries, issues.selectExpr(*ISSUE_KEY, LEDGER_UNIT), notes
        )
        .groupBy(*exprs("unit", f"year({created_date}) AS year"))
        .agg(*exprs("count(*) AS entries", f"{quantiles} AS delays"))
        .selectExpr(
            "* EXCEPT (delays)",
            "delays[0] AS p50_days",
            "delays[1] AS p90_days",
            "delays[2] AS p99_days",
        )
    )
