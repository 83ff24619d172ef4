SELECT project_id, iid, kpi_name, coalesce(sum(kpi_value), 0)::BIGINT AS model_total,
       coalesce(sum(kpi_value) FILTER (note_id IS NOT NULL AND is_last), 0)::BIGINT AS ledger_total,
       coalesce(sum(kpi_value) FILTER (note_id IS NULL), 0)::BIGINT AS from_description,
       coalesce(sum(kpi_value) FILTER (note_id IS NOT NULL AND NOT is_last), 0)::BIGINT AS overridden
FROM (SELECT *, line_no = max(line_no) OVER (PARTITION BY note_id, kpi_name) AS is_last FROM {{kpi_table}})
GROUP BY ALL HAVING model_total <> ledger_total
