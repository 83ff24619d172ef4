WITH known AS (
    SELECT * FROM {{time_per_unit_month}} WHERE year(month) BETWEEN 2021 AND 2024
), grid AS (
    SELECT unit, t, (DATE '2021-01-01' + to_months(t::INT))::DATE AS month
    FROM (SELECT unit, unnest(range(48)) AS t FROM known GROUP BY unit)
), centred AS (
    SELECT unit, t, coalesce(days, 0) AS y, avg(t) OVER season AS mean_t, avg(coalesce(days, 0)) OVER season AS mean_y
    FROM grid LEFT JOIN known USING (unit, month) WINDOW season AS (PARTITION BY unit, t % 12)
), fitted AS (
    SELECT *, regr_slope(y - mean_y, t - mean_t) OVER (PARTITION BY unit) AS trend_d FROM centred
)
SELECT unit, make_date(2025, t + 1, 1) AS month,
       greatest(mean_y + trend_d * (t + 48 - mean_t), 0) AS forecast_d, trend_d
FROM fitted WHERE t < 12
