WITH ledger AS (
    SELECT *, project_id AS report_id FROM {{ledger_build}}
    WHERE year(time AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Helsinki') = 2024
), booked_days AS (
    SELECT project_id, author, coalesce(spent_on, created_at::DATE) AS day, timesheet_funding AS funding,
           sum(seconds) AS net
    FROM {{time_entries}} JOIN {{ledger_dimensions}} USING (project_id, iid)
    WHERE author IS NOT NULL AND seconds IS NOT NULL
    GROUP BY ALL
), booked_months AS (
    SELECT project_id, author, funding, date_trunc('month', day)::DATE AS month, sum(net) AS funded,
           bool_or(net > 0 AND funding NOT IN ('Unit', 'unknown')) AS shown
    FROM booked_days WHERE year(day) = 2024 GROUP BY ALL
)
SELECT project_id, dataset, unit, author, NULL::VARCHAR AS funding, month, iid, time, value FROM {{stacked_report}}
UNION ALL
SELECT project_id, 'funded_hours', NULL, author, funding, month, NULL, NULL, funded / 3600
FROM booked_months WHERE shown
UNION ALL
SELECT project_id, 'base_hours', NULL, author, 'Base', month, NULL, NULL,
       (26100 * day(last_day(month)) - coalesce(sum(funded) FILTER (shown), 0)) / 3600
FROM booked_months GROUP BY project_id, author, month
