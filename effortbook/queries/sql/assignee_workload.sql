WITH named AS (
    SELECT DISTINCT * FROM (SELECT project_id, iid, unnest(assignees).username AS username FROM issues)
    WHERE username IS NOT NULL
), owned AS (
    SELECT project_id, coalesce(username, '(unassigned)') AS username, due_date,
           count(*) OVER (PARTITION BY project_id, iid) AS owners,
           greatest(coalesce(duration_inferred_s, 0) - coalesce(time_stats.total_time_spent, 0), 0) AS remaining
    FROM issues JOIN {{inferred_duration}} USING (project_id, iid) LEFT JOIN named USING (project_id, iid)
    WHERE state = 'opened'
)
SELECT project_id, username, count(*) AS open_projects, count(*) FILTER (owners > 1) AS shared_projects,
       count(*) FILTER (due_date < DATE '2025-01-01') AS overdue_projects, sum(remaining / owners) / 28800
           AS remaining_d
FROM owned GROUP BY project_id, username
