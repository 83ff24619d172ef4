WITH joined AS (
    SELECT project_id, iid, kind, nullif(string_agg(value, '+' ORDER BY position), '') AS text
    FROM {{classify_labels}} GROUP BY project_id, iid, kind
), dimensions AS (
    SELECT project_id, iid, map(list(kind), list(text)) AS kinds FROM joined GROUP BY project_id, iid
)
SELECT project_id, iid, title, state,
       coalesce(list_aggregate([a.username FOR a IN assignees], 'string_agg', ','), '') AS assignee,
       kinds['unit'] AS unit, kinds['funding'] AS funding, kinds['size'] AS size, kinds['status'] AS status,
       kinds['imp'] AS imp, string_split(unit, ':')[1] AS unit1,
       created_at AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Helsinki' AS time_created,
       updated_at AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Helsinki' AS time_updated,
       due_date::TIMESTAMP AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Helsinki' AS time_due,
       year(time_created)::INT AS year1,
       time_stats.time_estimate AS timeestimate_s, time_stats.total_time_spent AS timespent_s
FROM issues LEFT JOIN dimensions USING (project_id, iid)
