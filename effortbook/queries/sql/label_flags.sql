SELECT project_id, iid, state,
       bool_or(true) FILTER (value = 'a_Discuss') AS a_discuss,
       bool_or(true) FILTER (value = 'a_NoReport') AS a_noreport,
       bool_or(true) FILTER (value = 'Customer:Quillon') AS customer_quillon,
       bool_or(true) FILTER (value = 'Remote') AS remote,
       bool_or(true) FILTER (value = 'remote') AS label_remote,
       bool_or(true) FILTER (value = 'v2.0') AS v2_0,
       bool_or(true) FILTER (value = 'state') AS label_state
FROM issues LEFT JOIN (SELECT * FROM {{classify_labels}} WHERE kind = 'other') USING (project_id, iid)
GROUP BY project_id, iid, state
