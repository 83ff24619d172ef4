WITH best AS (
    SELECT unit1, year,
           row_number() OVER (PARTITION BY unit1, year ORDER BY timesaved DESC, project_id, iid)::INT AS place,
           project_id, iid, title, summary, timesaved, timesaved_multiplier
    FROM {{reported_projects}} WHERE timesaved > 0 AND unit1 IS NOT NULL QUALIFY place <= 10
), texts AS (
    WITH issues AS (SELECT project_id, iid, {time_estimate: 0, total_time_spent: timesaved} AS time_stats FROM best)
    SELECT * FROM {{format_durations}}
)
SELECT best.*, spent_rounded_text AS saved_text FROM best JOIN texts USING (project_id, iid)
