-- The notes after their change feed.
SELECT * FROM (SELECT *, false AS is_deleted FROM notes UNION ALL BY NAME SELECT * FROM note_updates)
QUALIFY row_number() OVER (PARTITION BY note_id ORDER BY updated_at DESC NULLS LAST, event_id DESC) = 1
    AND NOT is_deleted
