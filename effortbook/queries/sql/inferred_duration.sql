WITH steps AS (
    SELECT *,
           CASE coalesce(size, 'x-NA') WHEN '0-G' THEN 3600 WHEN '1-S' THEN 57600 WHEN '2-M' THEN 288000
                WHEN '3-L' THEN 1152000 WHEN 'x-NA' THEN 0 END AS nominal,
           CASE WHEN timeestimate_s > 0 THEN timeestimate_s ELSE nominal END AS planned,
           CASE WHEN planned IS NULL OR timespent_s > planned THEN timespent_s ELSE planned END AS inferred
    FROM {{project_dimensions}}
)
SELECT project_id, iid, size, nominal / 28800 AS size_d,
       inferred AS duration_inferred_s, inferred / 28800 AS duration_inferred_d
FROM steps
