WITH new_notes AS {{merged_notes}},
     lines AS (WITH notes AS (SELECT * FROM new_notes) SELECT * FROM {{note_lines}})
SELECT project_id, iid, name AS kpi_name, sum(number)::BIGINT AS total, count(*) AS lines
FROM {{kpi_values}} WHERE number IS NOT NULL GROUP BY ALL
