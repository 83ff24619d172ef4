WITH lenient AS (
    WITH lines AS (
        SELECT * REPLACE (translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line)
        FROM {{text_lines}})
    SELECT project_id, name AS kpi_name, count(number) AS valid, sum(number) AS total FROM {{kpi_values}} GROUP BY ALL
), exact AS (
    SELECT project_id, kpi_name, count(kpi_value) AS valid, sum(kpi_value) AS total FROM {{kpi_table}} GROUP BY ALL
)
SELECT project_id, kpi_name, coalesce(exact.valid, 0) AS strict_lines, lenient.valid AS lenient_lines,
       coalesce(exact.total, 0)::BIGINT AS strict_total, coalesce(lenient.total, 0)::BIGINT AS lenient_total
FROM lenient LEFT JOIN exact USING (project_id, kpi_name)
