WITH near AS (
    SELECT DISTINCT note_id, project_id, iid, author.name AS author, created_at, body,
           regexp_full_match(lower(body), '[\s\pZ]*removed[\s\pZ]+time[\s\pZ]+spent[^\pL\pN_]*') AS like_reset,
           regexp_extract(lower(body), '\b(added|subtracted) +([0-9.].*?) of time spent', ['verb', 'amount']) AS said
    FROM notes ANTI JOIN {{time_entries}} USING (note_id)
    WHERE body <> 'removed time spent' AND (like_reset OR said['verb'] <> '')
), lines AS (
    SELECT note_id, '/timesaved ' || said.amount AS line FROM near
)
SELECT near.* EXCLUDE (like_reset, said), CASE WHEN like_reset THEN 'reset' ELSE 'entry' END AS resembles,
       CASE said.verb WHEN 'subtracted' THEN -number ELSE number END AS likely_seconds
FROM near JOIN {{kpi_values}} USING (note_id)
