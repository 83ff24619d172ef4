SELECT project_id, iid, max(time) AS time,
       coalesce(sum(time_spent), 0)::BIGINT AS spent_s, sum(timesaved)::BIGINT AS saved_s
FROM {{ledger_build}} GROUP BY project_id, iid HAVING saved_s > 0
