WITH worded AS (
    SELECT DISTINCT *, regexp_extract(body, '[^\t-\r\x85\p{Z}]+') AS first_word FROM notes
)
SELECT note_id, n.project_id, n.iid, n.created_at, year(coalesce(spent_on, n.created_at))::INT AS year
FROM worded n LEFT JOIN {{time_entries}} USING (note_id)
WHERE first_word NOT IN ('', 'assigned', 'changed', 'subtracted') AND first_word NOT LIKE '/%'
