SELECT note_id, project_id, iid, created_at,
       row_number() OVER timeline AS seq,
       lag(note_id) OVER timeline AS previous_note_id
FROM (SELECT DISTINCT * FROM notes)
WINDOW timeline AS (PARTITION BY project_id, iid ORDER BY created_at, note_id)
