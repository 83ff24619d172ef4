-- The issues after their change feed.
SELECT * FROM {{issue_versions}}
QUALIFY updated_at = max(updated_at) OVER (PARTITION BY project_id, iid) AND NOT is_deleted
