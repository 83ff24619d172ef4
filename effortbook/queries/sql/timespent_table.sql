SELECT note_id, project_id, iid, local_time AS time_spentat, author AS spender,
       strftime(local_time, '%Y-%m') AS yearmonth, seconds AS timespent_s
FROM {{entries_with_resets}} SEMI JOIN issues USING (project_id, iid)
WHERE voided_at IS NULL
