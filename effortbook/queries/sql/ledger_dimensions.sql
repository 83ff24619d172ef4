SELECT project_id, iid,
       coalesce(string_agg(value, '-' ORDER BY position) FILTER (kind = 'unit'), '') AS unit,
       coalesce(nullif(string_agg(value, '-' ORDER BY position) FILTER (kind = 'funding'), ''), 'Unknown') AS funding,
       coalesce(string_agg(value, '-' ORDER BY position) FILTER (kind = 'status'), '') AS status,
       coalesce(arg_max(value, position) FILTER (kind = 'funding'), 'unknown') AS timesheet_funding
FROM issues LEFT JOIN {{classify_labels}} USING (project_id, iid)
GROUP BY project_id, iid
