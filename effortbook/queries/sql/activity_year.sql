SELECT project_id, iid, count(note_id) AS activity_notes,
       list_sort(list_append(list(n.year), year(i.created_at)), 'ASC', 'NULLS LAST')[count(note_id) // 2 + 1]::INT
           AS year
FROM issues i LEFT JOIN {{activity_notes}} n USING (project_id, iid)
GROUP BY project_id, iid, i.created_at
