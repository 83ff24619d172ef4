WITH booked AS (
    SELECT project_id, iid, count(*) FILTER (voided_at IS NULL) AS entries, sum(seconds) FILTER (voided_at IS NULL)
        AS net
    FROM {{entries_with_resets}} GROUP BY ALL
), resets AS (
    SELECT project_id, iid, max(created_at) AS last_reset_at FROM notes WHERE body = 'removed time spent' GROUP BY ALL
)
SELECT project_id, iid, coalesce(entries, 0) AS entries, coalesce(net, 0)::BIGINT AS spent_s, last_reset_at
FROM booked FULL JOIN resets USING (project_id, iid)
