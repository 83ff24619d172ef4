-- The project table without the issues that are labelled to stay out of reports.
SELECT * FROM {{project_model}} ANTI JOIN (
    SELECT * FROM issues WHERE list_contains(labels, 'a_NoReport') OR list_contains(labels, 'Status::9-Special')
) USING (project_id, iid)
