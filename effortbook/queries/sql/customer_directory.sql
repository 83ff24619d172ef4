SELECT address, count(*) AS project_count,
       count(*) FILTER ('contact' IN roles) AS as_contact, count(*) FILTER ('supervisor' IN roles) AS as_supervisor,
       coalesce(sum(time_stats.total_time_spent), 0)::BIGINT AS spent_s,
       min(created_at) AS first_project_at, max(created_at) AS last_project_at,
       last(title ORDER BY created_at, project_id, iid) AS last_title
FROM {{customer_projects}} JOIN issues USING (project_id, iid) GROUP BY address
