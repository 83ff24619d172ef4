SELECT project_id, iid,
       bool_or(true) FILTER (value = 'Coding') AS coding,
       bool_or(true) FILTER (value = 'Automation') AS automation,
       bool_or(true) FILTER (value = 'DataCare') AS datacare,
       bool_or(true) FILTER (value = 'WebApp') AS webapp,
       bool_or(true) FILTER (value = 'webapp') AS task_webapp,
       bool_or(true) FILTER (value = 'Data.Viz') AS data_viz,
       string_agg(value, ',' ORDER BY position) AS task
FROM issues LEFT JOIN (SELECT * FROM {{classify_labels}} WHERE kind = 'task') USING (project_id, iid)
GROUP BY project_id, iid
