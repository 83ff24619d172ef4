WITH lines AS {{note_lines}}
SELECT text, count(*) AS uses, number AS seconds FROM {{kpi_values}} WHERE name = 'timesaved' GROUP BY ALL
