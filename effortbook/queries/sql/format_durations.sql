WITH amounts AS (
    SELECT project_id, iid, unnest(['estimate', 'spent', 'rounded']) AS shown,
           unnest([time_stats.time_estimate, time_stats.total_time_spent,
                   round_even(time_stats.total_time_spent / 3600, 0)::BIGINT * 3600]) AS s
    FROM issues
), texts AS (
    SELECT *, CASE WHEN s <= 0 THEN '' WHEN s > 0 THEN concat(
        nullif(s // 576000, 0) || 'mo', nullif(s // 144000 % 4, 0) || 'w', nullif(s // 28800 % 5, 0) || 'd',
        nullif(s // 3600 % 8, 0) || 'h', nullif(s // 60 % 60, 0) || 'm', nullif(s % 60, 0) || 's') END AS text
    FROM amounts
)
SELECT project_id, iid,
       max(text) FILTER (shown = 'estimate') AS estimate_text,
       max(text) FILTER (shown = 'spent') AS spent_text,
       max(text) FILTER (shown = 'rounded') AS spent_rounded_text
FROM texts GROUP BY ALL
