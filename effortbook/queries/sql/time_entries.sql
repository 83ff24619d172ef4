WITH entries AS (
    SELECT DISTINCT *, regexp_extract(body, ' at ([0-9-]+)', 1) AS stated
    FROM notes
    WHERE regexp_full_match(
        body, '(added|subtracted) ([0-9]+[a-z]{1,2} ?)+ of time spent( at [0-9]{4}-[0-9]{2}-[0-9]{2})?\n?')
), terms AS (
    SELECT note_id,
           unnest(regexp_extract_all(body, '([0-9]+)([a-z]+)', 1)) AS digits,
           unnest(regexp_extract_all(body, '([0-9]+)([a-z]+)', 2)) AS unit
    FROM entries
), sums AS (
    SELECT note_id, CASE WHEN count(term) = count(*) THEN try_cast(sum(term) AS BIGINT) END AS amount
    FROM (SELECT note_id, try_cast(digits AS BIGINT)::HUGEINT * length AS term
          FROM terms LEFT JOIN {{unit_lengths}} USING (unit))
    GROUP BY note_id
)
SELECT note_id, project_id, iid, author.name AS author, created_at,
       CASE WHEN body LIKE 'added%' THEN amount ELSE -amount END AS seconds,
       CASE WHEN stated NOT LIKE '0000%' THEN try_cast(stated AS DATE) END AS spent_on,
       coalesce(spent_on::TIMESTAMP AT TIME ZONE 'Europe/Helsinki' AT TIME ZONE 'UTC', created_at) AS spent_at
FROM entries JOIN sums USING (note_id)
