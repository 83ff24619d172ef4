SELECT note_id, lag(note_id) OVER alike AS earlier_note_id, project_id, iid, author, seconds,
       date_diff('microsecond', lag(created_at) OVER alike, created_at) // 1000 AS gap_ms
FROM {{time_entries}} WHERE author IS NOT NULL AND seconds IS NOT NULL
WINDOW alike AS (PARTITION BY project_id, iid, author, seconds, spent_on ORDER BY created_at, note_id)
QUALIFY created_at - lag(created_at) OVER alike <= INTERVAL 10 MINUTE
