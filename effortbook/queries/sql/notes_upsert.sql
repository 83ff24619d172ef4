SELECT note_id, project_id, iid, created_at, n.author.name AS author, n.author.username AS username, body
FROM {{merged_notes}} n
