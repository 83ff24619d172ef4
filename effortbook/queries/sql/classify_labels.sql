WITH pieces AS (
    SELECT *, string_split(label, '::') AS scoped, string_split(label, ':') AS keyed,
           CASE WHEN len(scoped) = 2 AND scoped[1] IN ('Unit', 'Size', 'Funding', 'Status') THEN scoped
                WHEN len(keyed) = 2 AND keyed[1] IN ('Task', 'Imp') THEN keyed
                ELSE ['other', label] END AS pair
    FROM (SELECT project_id, iid, generate_subscripts(labels, 1) AS position, unnest(labels) AS label FROM issues)
    WHERE label IS NOT NULL
)
SELECT project_id, iid, position::INT AS position, lower(pair[1]) AS kind, pair[2] AS value,
       len(scoped) > 2 OR (len(scoped) = 1 AND len(keyed) > 2) AS malformed
FROM pieces
