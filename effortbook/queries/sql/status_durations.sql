WITH every_version AS MATERIALIZED (
    SELECT project_id, iid, updated_at, state, labels, false AS is_deleted, [0, version_id] AS event_id
    FROM issue_versions
    UNION ALL SELECT project_id, iid, updated_at, state, labels, false, [1, 0] FROM issues
    UNION ALL SELECT project_id, iid, updated_at, state, labels, is_deleted, [2, event_id] FROM issue_updates
), history AS (
    WITH issue_updates AS (SELECT * FROM every_version) SELECT * FROM {{issue_history}}
), stays AS (
    SELECT unit, status, project_id, iid,
           sum(epoch_us(least(valid_to, TIMESTAMP '2025-04-01')) - epoch_us(valid_from)) / 86400e6 AS days,
           bool_or(coalesce(valid_to > TIMESTAMP '2025-04-01', true)) AS is_still_there
    FROM history
    WHERE state = 'opened' AND valid_from < TIMESTAMP '2025-04-01'
    GROUP BY ALL
)
SELECT unit, status, count(*) AS project_count, count(*) FILTER (is_still_there) AS current_projects,
       avg(days) AS mean_days, max(days) AS longest_days
FROM stays GROUP BY ALL
