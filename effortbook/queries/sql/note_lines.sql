-- Every line of every distinct note.
SELECT project_id, iid, note_id, created_at, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
FROM (SELECT DISTINCT *, string_split(body, chr(10)) AS lines FROM notes)
