WITH tasks AS (
    SELECT *, count(*) OVER (PARTITION BY project_id, iid) AS parts
    FROM (SELECT DISTINCT project_id, iid, coalesce(value, '(none)') AS task
          FROM issues LEFT JOIN (SELECT * FROM {{classify_labels}} WHERE kind = 'task') USING (project_id, iid))
)
SELECT task, year(time_spentat)::INT AS year, count(DISTINCT (project_id, iid)) AS project_count,
       sum(timespent_s) / 28800 AS days_touched, sum(timespent_s / parts) / 28800 AS days_shared
FROM {{timespent_table}} JOIN tasks USING (project_id, iid) WHERE timespent_s IS NOT NULL GROUP BY ALL
