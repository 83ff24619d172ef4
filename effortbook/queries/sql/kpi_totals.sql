SELECT project_id, iid,
       (sum(kpi_value) FILTER (kpi_name = 'timesaved'))::BIGINT AS timesaved,
       (sum(kpi_value) FILTER (kpi_name = 'projects'))::BIGINT AS projects,
       (sum(kpi_value) FILTER (kpi_name = 'publications'))::BIGINT AS publications,
       (sum(kpi_value) FILTER (kpi_name = 'software'))::BIGINT AS software,
       (sum(kpi_value) FILTER (kpi_name = 'datasets'))::BIGINT AS datasets,
       (sum(kpi_value) FILTER (kpi_name = 'outputs'))::BIGINT AS outputs,
       timesaved / nullif(max(time_stats.total_time_spent), 0) AS timesaved_multiplier
FROM issues LEFT JOIN {{kpi_table}} USING (project_id, iid)
GROUP BY project_id, iid
