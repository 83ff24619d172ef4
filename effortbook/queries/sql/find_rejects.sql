WITH entries AS (
    SELECT * FROM {{time_entries}}
    JOIN (SELECT DISTINCT note_id, body FROM notes) USING (note_id)
    SEMI JOIN issues USING (project_id, iid)
), lines AS {{text_lines}}
SELECT project_id, iid, note_id, 'entry_duration' AS kind, 0 AS position, body AS text
FROM entries WHERE seconds IS NULL
UNION ALL
SELECT project_id, iid, note_id, 'entry_date', 0, body FROM entries WHERE spent_on IS NULL AND body LIKE '%spent at%'
UNION ALL
SELECT project_id, iid, note_id, CASE type WHEN 'time' THEN 'kpi_duration' ELSE 'kpi_integer' END, line_no::INT, line
FROM {{kpi_values}} WHERE number IS NULL
UNION ALL
SELECT project_id, iid, NULL, 'label', position, value FROM {{classify_labels}} WHERE malformed
UNION ALL
SELECT project_id, iid, NULL, 'size', 0, size
FROM {{project_dimensions}} WHERE size NOT IN ('0-G', '1-S', '2-M', '3-L', 'x-NA')
