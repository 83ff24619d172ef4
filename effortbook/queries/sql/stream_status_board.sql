WITH still_open AS (SELECT * FROM {{issues_upsert}} WHERE state = 'opened'),
     dimensions AS (WITH issues AS (SELECT * FROM still_open) SELECT * FROM {{ledger_dimensions}})
SELECT unit, status, count(*) AS open_projects,
       coalesce(sum(time_estimate), 0)::BIGINT AS estimate_s, coalesce(sum(total_time_spent), 0)::BIGINT AS spent_s
FROM still_open JOIN dimensions USING (project_id, iid) GROUP BY unit, status
