WITH entries AS (
    SELECT *, date_trunc('month', local_time)::DATE AS month,
           (month + INTERVAL 1 MONTH) AT TIME ZONE 'Europe/Helsinki' AT TIME ZONE 'UTC' AS closes_at
    FROM {{entries_with_resets}} SEMI JOIN issues USING (project_id, iid) WHERE seconds IS NOT NULL
)
SELECT project_id, month,
       coalesce(sum(seconds) FILTER (created_at < closes_at AND (voided_at < closes_at) IS NOT TRUE), 0)::BIGINT
           AS at_close_s,
       coalesce(sum(seconds) FILTER (created_at < closes_at AND voided_at >= closes_at), 0)::BIGINT AS voided_later_s,
       coalesce(sum(seconds) FILTER (created_at >= closes_at AND voided_at IS NULL), 0)::BIGINT AS added_later_s,
       at_close_s - voided_later_s + added_later_s AS current_s
FROM entries GROUP BY project_id, month
