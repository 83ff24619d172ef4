SELECT project_id, iid, status, assignee,
       greatest(i.created_at, max(n.created_at) FILTER (n.created_at < TIMESTAMP '2025-01-01')) AS last_activity,
       (DATE '2025-01-01' - last_activity::DATE)::INT AS idle_days,
       (due_date < DATE '2025-01-01') IS TRUE AS overdue
FROM issues i JOIN {{project_dimensions}} USING (project_id, iid) LEFT JOIN {{activity_notes}} n USING (project_id, iid)
WHERE i.state = 'opened'
GROUP BY project_id, iid, status, assignee, i.created_at, due_date HAVING idle_days > 90
