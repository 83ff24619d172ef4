WITH running AS (
    SELECT project_id, iid, time_stats.time_estimate AS estimate_s, note_id, spent_at,
           (sum(seconds) OVER (PARTITION BY project_id, iid ORDER BY spent_at, note_id))::BIGINT AS running_s,
           (sum(seconds) OVER (PARTITION BY project_id, iid))::BIGINT AS final_s
    FROM {{entries_with_resets}} JOIN issues USING (project_id, iid)
    WHERE voided_at IS NULL AND seconds IS NOT NULL AND estimate_s > 0
)
SELECT * FROM running WHERE running_s > estimate_s
QUALIFY row_number() OVER (PARTITION BY project_id, iid ORDER BY spent_at, note_id) = 1
