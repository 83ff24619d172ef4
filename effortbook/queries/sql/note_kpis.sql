SELECT note_id, project_id, iid,
       max(kpi_value) FILTER (kpi_name = 'timesaved') AS timesaved,
       max(kpi_value) FILTER (kpi_name = 'projects') AS projects,
       max(kpi_value) FILTER (kpi_name = 'publications') AS publications,
       max(kpi_value) FILTER (kpi_name = 'software') AS software,
       max(kpi_value) FILTER (kpi_name = 'datasets') AS datasets,
       max(kpi_value) FILTER (kpi_name = 'outputs') AS outputs
FROM (SELECT * FROM {{kpi_table}} WHERE note_id IS NOT NULL
      QUALIFY line_no = max(line_no) OVER (PARTITION BY note_id, kpi_name))
GROUP BY ALL
