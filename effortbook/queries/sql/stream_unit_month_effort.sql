SELECT unit, date_trunc('month', time_spentat)::DATE AS month, count(*) AS entries, sum(timespent_s) / 28800 AS days
FROM {{timespent_table}} JOIN {{ledger_dimensions}} USING (project_id, iid)
WHERE timespent_s IS NOT NULL AND unit <> '' GROUP BY ALL
