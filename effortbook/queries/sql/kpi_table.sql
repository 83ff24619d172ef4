WITH lines AS {{text_lines}}
SELECT project_id, iid, note_id, line_no::INT AS line_no, name AS kpi_name, number AS kpi_value,
       created_at AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Helsinki' AS time_kpi
FROM {{kpi_values}}
