WITH terms AS (
    SELECT project_id, iid, created_at, note_id,
           unnest(regexp_extract_all(body, '([0-9]+)([a-z]+)', 1)) AS digits,
           unnest(regexp_extract_all(body, '([0-9]+)([a-z]+)', 2)) AS unit
    FROM (SELECT * FROM notes UNION BY NAME SELECT * FROM estimate_notes)
    WHERE regexp_full_match(body, 'changed time estimate to( [0-9]+[a-z]{1,2})+')
), changes AS (
    SELECT project_id, iid, created_at, note_id, TRY_CAST(sum(digits::HUGEINT * length) AS BIGINT) AS estimate_s
    FROM terms LEFT JOIN {{unit_lengths}} USING (unit)
    GROUP BY ALL HAVING count(length) = count(*) AND estimate_s > 0
), announced AS (
    SELECT project_id, iid, list(estimate_s ORDER BY created_at, note_id) AS amounts FROM changes GROUP BY ALL
)
SELECT project_id, iid, state, time_stats.total_time_spent AS spent_s, len(amounts) AS estimates,
       amounts[1] AS first_estimate_s, amounts[-1] AS last_estimate_s, spent_s / amounts[1] AS first_ratio
FROM issues JOIN announced USING (project_id, iid)
