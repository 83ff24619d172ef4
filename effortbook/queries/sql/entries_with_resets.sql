-- Time entries with their local time and the time of the first reset that follows them.
SELECT e.*,
       spent_at AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Helsinki' AS local_time,
       (SELECT min(r.created_at) FROM notes r
        WHERE r.body = 'removed time spent' AND r.project_id = e.project_id AND r.iid = e.iid
          AND (r.created_at, r.note_id) > (e.created_at, e.note_id)) AS voided_at
FROM {{time_entries}} e
