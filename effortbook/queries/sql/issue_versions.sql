-- The stored issues and their updates, one version per issue and time.
SELECT * FROM (SELECT *, false AS is_deleted FROM issues UNION ALL BY NAME SELECT * FROM issue_updates)
QUALIFY row_number() OVER (PARTITION BY project_id, iid, updated_at ORDER BY event_id DESC NULLS LAST) = 1
