SELECT project_id, path_with_namespace AS tracker, count(DISTINCT iid) AS issue_count, count(kind) AS reject_count,
       count(DISTINCT iid) FILTER (kind IS NOT NULL) AS bad_issues, min(iid) FILTER (kind IS NOT NULL) AS first_bad_iid,
       reject_count = 0 AS published, CASE WHEN published THEN issue_count ELSE 0 END AS published_rows
FROM issues LEFT JOIN {{find_rejects}} USING (project_id, iid) LEFT JOIN trackers USING (project_id)
GROUP BY project_id, path_with_namespace
