SELECT 'ledger' AS output, count(*) AS row_count FROM {{ledger_build}}
UNION ALL SELECT 'projects', count(*) FROM issues
UNION ALL SELECT 'timespent', count(*) FROM {{timespent_table}}
UNION ALL SELECT 'kpis', count(*) FROM {{kpi_table}}
UNION ALL SELECT 'metadata', count(*) FROM {{metadata_table}}
UNION ALL SELECT 'tasks', count(*) FROM {{classify_labels}} WHERE kind = 'task'
UNION ALL SELECT 'labels', count(*) FROM {{classify_labels}} WHERE kind = 'other'
UNION ALL SELECT 'timesheets', count(*) FROM {{timesheets_all_staff}}
UNION ALL SELECT 'rejects', count(*) FROM {{find_rejects}}
UNION ALL SELECT 'time_per_unit', count(*) FROM {{time_per_unit}}
UNION ALL SELECT 'time_per_unit_month', count(*) FROM {{time_per_unit_month}}
UNION ALL SELECT 'person_unit_share', count(*) FROM {{person_unit_share}}
UNION ALL SELECT 'cumulative_spent_saved', count(*) FROM {{cumulative_spent_saved}}
