-- Each address with each issue that names it, and in which roles.
SELECT translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address, project_id, iid,
       list(DISTINCT name) AS roles
FROM {{metadata_values}}
WHERE name <> 'summary' AND regexp_full_match(text, '[^@]+@[^@]+') AND NOT regexp_matches(text, '[\t-\r\x85\p{Z}]')
GROUP BY ALL
