WITH lines AS {{note_lines}}, closings AS (
    SELECT DISTINCT note_id, project_id, iid, created_at AS closed_at,
           created_at + INTERVAL 720 HOUR AS deadline, author.name AS closed_by
    FROM notes WHERE body = 'closed'
)
SELECT * FROM closings c
WHERE deadline < (SELECT max(created_at) FROM notes) AND NOT EXISTS (
    SELECT 1 FROM {{kpi_values}} k
    WHERE k.project_id = c.project_id AND k.iid = c.iid AND k.created_at <= c.deadline
      AND k.name = 'timesaved' AND k.number IS NOT NULL)
