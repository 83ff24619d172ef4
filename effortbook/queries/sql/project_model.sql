SELECT project_id, iid, title, state, assignee, unit, funding, d.size, status, imp, unit1,
       time_created, time_updated, time_due, year, year1, timeestimate_s, timespent_s,
       size_d, duration_inferred_s, duration_inferred_d, contact, supervisor, summary,
       timesaved, projects, publications, software, datasets, outputs,
       timesaved AS timesaved_s, timesaved_multiplier, task
FROM {{project_dimensions}} d
JOIN {{activity_year}} USING (project_id, iid)
JOIN {{inferred_duration}} USING (project_id, iid)
JOIN {{metadata_wide}} USING (project_id, iid)
JOIN {{kpi_totals}} USING (project_id, iid)
JOIN {{task_flags}} USING (project_id, iid)
