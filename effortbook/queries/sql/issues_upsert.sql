SELECT issue_id, project_id, iid, title, state, created_at, updated_at, due_date, time_stats.*,
       [a.username FOR a IN assignees] AS assignees, labels, description
FROM {{merged_issues}}
