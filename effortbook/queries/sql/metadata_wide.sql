WITH joined AS (
    SELECT project_id, iid, name, string_agg(text, ',' ORDER BY created_at NULLS FIRST, note_id, line_no, item_no)
        AS text
    FROM {{metadata_values}} GROUP BY project_id, iid, name
)
SELECT project_id, iid, max(text) FILTER (name = 'contact') AS contact,
       max(text) FILTER (name = 'supervisor') AS supervisor, max(text) FILTER (name = 'summary') AS summary
FROM issues LEFT JOIN joined USING (project_id, iid)
GROUP BY project_id, iid
