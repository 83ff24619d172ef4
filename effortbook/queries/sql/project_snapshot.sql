WITH label_lists AS (
    SELECT project_id, iid, title, state,
           coalesce(list(value ORDER BY position) FILTER (kind = 'unit'), []) AS unit_list,
           coalesce(list(value ORDER BY position) FILTER (kind = 'size'), []) AS size_list,
           coalesce(list(value ORDER BY position) FILTER (kind = 'funding'), []) AS funding_list,
           coalesce(list(value ORDER BY position) FILTER (kind = 'status'), []) AS status_list,
           coalesce(list(value ORDER BY position) FILTER (kind = 'task'), []) AS task_list,
           coalesce(list(value ORDER BY position) FILTER (kind = 'imp'), []) AS importance_list,
           coalesce(list(value ORDER BY position) FILTER (kind = 'other'), []) AS label_list
    FROM issues LEFT JOIN {{classify_labels}} USING (project_id, iid)
    GROUP BY project_id, iid, title, state
), item_lists AS (
    SELECT project_id, iid,
           count(*) FILTER (list_name = 'time') AS time_items,
           count(*) FILTER (list_name = 'kpi') AS kpi_items,
           count(*) FILTER (list_name = 'metadata') AS metadata_items,
           coalesce(sum(amount) FILTER (list_name = 'time'), 0)::BIGINT AS time_items_s,
           (list(name ORDER BY position) FILTER (list_name = 'time'))[1] AS first_spender,
           (list(name ORDER BY position) FILTER (list_name = 'time'))[-1] AS last_spender
    FROM issues LEFT JOIN {{project_json_exchange}} USING (project_id, iid)
    GROUP BY project_id, iid
)
SELECT project_id, iid, title, state, year,
       label_lists.* EXCLUDE (project_id, iid, title, state), item_lists.* EXCLUDE (project_id, iid)
FROM label_lists JOIN item_lists USING (project_id, iid) JOIN {{activity_year}} USING (project_id, iid)
