WITH periods AS (
    SELECT project_id,
           date_trunc('month', opened_at AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Helsinki') AS opened_in,
           date_trunc('month', closed_at AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Helsinki') AS closed_in
    FROM {{open_periods}}
), months AS (
    SELECT project_id,
           unnest(generate_series(min(opened_in), max(coalesce(closed_in, opened_in)), INTERVAL 1 MONTH))::DATE AS month
    FROM periods GROUP BY project_id
)
SELECT project_id, month, count(*) FILTER (opened_in = month) AS opened, count(*) FILTER (closed_in = month) AS closed,
       count(*) FILTER (opened_in <= month AND (closed_in IS NULL OR closed_in > month)) AS open_at_end
FROM months JOIN periods USING (project_id) GROUP BY project_id, month
