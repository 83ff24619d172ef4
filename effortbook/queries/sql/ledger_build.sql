WITH headers AS (
    SELECT *, title AS project FROM issues JOIN {{ledger_dimensions}} USING (project_id, iid)
), timeline AS (
    SELECT *, count(*) FILTER (body = 'removed time spent') OVER (
                  PARTITION BY project_id, iid ORDER BY created_at DESC, note_id DESC) AS later_resets
    FROM (SELECT DISTINCT * FROM notes)
)
SELECT project_id, iid, NULL::BIGINT AS note_id, project, unit, funding, state, status,
       created_at AS time, created_at AS time_created,
       coalesce(list_aggregate([a.username FOR a IN assignees], 'string_agg', ','), '') AS assignee,
       time_stats.time_estimate AS time_estimate, time_stats.total_time_spent AS total_time_spent,
       NULL::VARCHAR AS author,
       (SELECT min(0)
       FROM timeline t WHERE (t.project_id, t.iid) = (h.project_id, h.iid) AND later_resets > 0) AS time_spent
FROM headers h
UNION ALL BY NAME
SELECT t.project_id, t.iid, note_id, project, unit, funding, state, status,
       coalesce(spent_at, t.created_at) AS time, t.author.name AS author,
       CASE WHEN later_resets = 0 THEN coalesce(seconds, 0) ELSE 0 END AS time_spent,
       body IS NOT DISTINCT FROM 'closed' AS is_closed,
       timesaved, projects, publications, software, datasets, outputs
FROM timeline t JOIN headers USING (project_id, iid)
LEFT JOIN {{time_entries}} USING (note_id)
LEFT JOIN {{note_kpis}} USING (note_id)
