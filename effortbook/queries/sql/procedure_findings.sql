WITH classified AS {{classify_labels}}, scopes AS (
    SELECT project_id, iid, kind, count(DISTINCT nullif(value, '')) AS found
    FROM (SELECT project_id, iid, unnest(['unit', 'size', 'funding', 'status']) AS kind FROM issues)
    LEFT JOIN classified USING (project_id, iid, kind) GROUP BY ALL
), findings AS (
    SELECT project_id, iid, CASE found WHEN 0 THEN 'no_' ELSE 'several_' END || kind AS finding
    FROM scopes WHERE found <> 1
    UNION
    SELECT project_id, iid, 'no_estimate' FROM issues WHERE (time_stats.time_estimate > 0) IS NOT TRUE
    UNION
    SELECT project_id, iid, 'no_contact' FROM issues
    ANTI JOIN (SELECT * FROM {{metadata_values}} WHERE name = 'contact' AND text <> '') USING (project_id, iid)
    UNION
    SELECT project_id, iid, 'not_closed' FROM classified JOIN issues USING (project_id, iid)
    WHERE kind = 'status' AND value IN ('6-Done', '8-Cancelled') AND state <> 'closed'
    UNION
    SELECT project_id, iid, 'no_timesaved' FROM classified JOIN {{kpi_totals}} USING (project_id, iid)
    WHERE kind = 'status' AND value = '6-Done' AND timesaved IS NULL
)
SELECT project_id, iid, finding, assignee FROM findings JOIN {{project_dimensions}} USING (project_id, iid)
