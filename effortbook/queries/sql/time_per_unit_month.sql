SELECT unit, date_trunc('month', time AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Helsinki')::DATE AS month,
       coalesce(sum(time_spent), 0) / 28800 AS days
FROM {{ledger_build}} WHERE unit <> '' GROUP BY unit, month
