SELECT project_id, iid,
       CASE WHEN issue_id IS NULL THEN 'no_issue' WHEN time_stats.total_time_spent IS NULL THEN 'no_total'
            ELSE 'differs' END AS finding,
       time_stats.total_time_spent AS tracker_s, coalesce(net, 0)::BIGINT AS entries_s,
       tracker_s - entries_s AS difference_s
FROM issues FULL JOIN (
    SELECT project_id, iid, sum(seconds) AS net FROM {{entries_with_resets}} WHERE voided_at IS NULL GROUP BY ALL
) USING (project_id, iid)
WHERE tracker_s IS DISTINCT FROM entries_s
