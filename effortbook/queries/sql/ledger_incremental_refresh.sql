WITH new_issues AS {{merged_issues}}, new_notes AS {{merged_notes}}, before AS {{ledger_build}},
     after AS (
         WITH issues AS (SELECT * FROM new_issues), notes AS (SELECT * FROM new_notes)
         SELECT * FROM {{ledger_build}}),
     gone AS (SELECT * FROM before EXCEPT SELECT * FROM after),
     come AS (SELECT * FROM after EXCEPT SELECT * FROM before)
SELECT coalesce(g.project_id, c.project_id) AS project_id, coalesce(g.iid, c.iid) AS iid,
       coalesce(g.note_id, c.note_id) AS note_id,
       CASE WHEN g.iid IS NULL THEN 'insert' WHEN c.iid IS NULL THEN 'delete' ELSE 'update' END AS change,
       g.unit AS old_unit, c.unit AS new_unit, g.time_spent AS old_time_spent, c.time_spent AS new_time_spent
FROM gone g FULL JOIN come c ON g.project_id = c.project_id AND g.iid = c.iid AND g.note_id IS NOT DISTINCT
FROM c.note_id
