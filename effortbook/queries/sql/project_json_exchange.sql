WITH items AS (
    SELECT project_id, iid, note_id, 'time' AS list_name, spender AS name, timespent_s AS amount, time_spentat AS time
    FROM {{timespent_table}}
    UNION ALL BY NAME
    SELECT project_id, iid, note_id, line_no, 'kpi' AS list_name, kpi_name AS name,
           kpi_value AS amount, time_kpi AS time
    FROM {{kpi_table}}
    UNION ALL BY NAME
    SELECT project_id, iid, note_id, line_no, item_no, 'metadata' AS list_name,
           metadata_name AS name, metadata_value AS text, time_metadata AS time
    FROM {{metadata_table}}
)
SELECT project_id, iid, list_name,
       row_number() OVER (
           PARTITION BY project_id, iid, list_name ORDER BY created_at NULLS FIRST, note_id, line_no, item_no
       ) AS position,
       name, amount, text, time
FROM items LEFT JOIN (SELECT DISTINCT note_id, created_at FROM notes) USING (note_id)
