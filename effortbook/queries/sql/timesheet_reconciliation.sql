WITH sheets AS (
    SELECT author, strftime(coalesce(spent_on, created_at), '%Y-%m') AS yearmonth,
           sum(seconds) AS booked, sum(seconds) FILTER (voided_at IS NOT NULL) AS voided
    FROM {{entries_with_resets}} SEMI JOIN issues USING (project_id, iid) GROUP BY ALL
), model AS (
    SELECT spender AS author, yearmonth, sum(timespent_s) AS reported FROM {{timespent_table}} GROUP BY ALL
)
SELECT author, yearmonth, coalesce(booked, 0)::BIGINT AS timesheet_s, coalesce(reported, 0)::BIGINT AS model_s,
       coalesce(voided, 0)::BIGINT AS voided_s, model_s - timesheet_s + voided_s AS shifted_s
FROM sheets FULL JOIN model USING (author, yearmonth)
WHERE author IS NOT NULL AND timesheet_s <> model_s
