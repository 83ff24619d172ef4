-- The items that the relation `commands` (name, type, pattern) finds in the relation `lines`.
WITH matched AS (
    SELECT *, regexp_replace(line, '^' || pattern || ':?', '') AS rest,
           CASE type WHEN 'list' THEN string_split(rest, ',') ELSE [rest] END AS items
    FROM lines JOIN commands ON line[1:4] = pattern[1:4] AND regexp_matches(line, '^' || pattern)
), items AS (
    SELECT * EXCLUDE (item), regexp_replace(item, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g') AS text
    FROM (SELECT * EXCLUDE (rest, items), generate_subscripts(items, 1) AS item_no, unnest(items) AS item FROM matched)
), terms AS (
    SELECT text, generate_subscripts(found, 1) AS place, unnest(found) AS term
    FROM (SELECT DISTINCT text, regexp_extract_all(text, '[0-9.-]+ *[A-Za-z]{1,2}') AS found FROM items)
), durations AS (
    SELECT text, try_cast(trunc(list_reduce(
               list(try_cast(regexp_extract(term, '^(-?([0-9]+\.?[0-9]*|\.[0-9]+))[ A-Za-z]', 1) AS DOUBLE) * length
                    ORDER BY place),
               lambda a, b: a + b)) AS BIGINT) AS seconds
    FROM terms LEFT JOIN {{unit_lengths}} ON unit = regexp_extract(term, '[A-Za-z]+')
    GROUP BY text
)
SELECT items.*,
       CASE WHEN type = 'time' THEN seconds
            WHEN type = 'int' AND regexp_full_match(text, '[+-]?[0-9]+') THEN try_cast(text AS BIGINT) END AS number
FROM items LEFT JOIN durations USING (text)
