WITH switches AS (
    SELECT DISTINCT project_id, iid, n.created_at, note_id, body
    FROM notes n JOIN issues i USING (project_id, iid)
    WHERE body IN ('closed', 'reopened') AND n.created_at >= i.created_at
    UNION ALL
    SELECT project_id, iid, created_at, NULL, 'reopened' FROM issues
), effective AS (
    SELECT * FROM switches
    QUALIFY body <> lag(body, 1, 'closed') OVER (PARTITION BY project_id, iid ORDER BY created_at, note_id NULLS FIRST)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY project_id, iid, body ORDER BY created_at)::INT AS period_no
    FROM effective
)
SELECT project_id, iid, period_no,
       min(created_at) FILTER (body = 'reopened') AS opened_at, min(created_at) FILTER (body = 'closed') AS closed_at,
       date_diff('microsecond', opened_at, closed_at) / 86400e6 AS days_open
FROM numbered GROUP BY project_id, iid, period_no
