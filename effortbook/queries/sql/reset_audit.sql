WITH resets AS (
    SELECT project_id, iid, count(DISTINCT note_id) AS resets, max(created_at) AS last_reset_at,
           list(author.name ORDER BY created_at, note_id)[-1] AS last_reset_by
    FROM notes WHERE body = 'removed time spent' GROUP BY project_id, iid
)
SELECT r.*, count(voided_at) AS voided_entries,
       coalesce(sum(seconds) FILTER (voided_at IS NOT NULL), 0)::BIGINT AS voided_s,
       coalesce(sum(seconds) FILTER (voided_at IS NULL), 0)::BIGINT AS kept_s
FROM resets r LEFT JOIN {{entries_with_resets}} USING (project_id, iid) GROUP BY ALL
