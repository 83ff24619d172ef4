-- Net seconds and entries per author, day and funding source.
SELECT author, coalesce(spent_on, created_at::DATE) AS day, timesheet_funding AS funding,
       count(*) AS entries, sum(seconds) AS net
FROM {{time_entries}} JOIN {{ledger_dimensions}} USING (project_id, iid)
WHERE author IS NOT NULL AND seconds IS NOT NULL
GROUP BY ALL
