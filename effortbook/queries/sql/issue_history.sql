WITH versions AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY project_id, iid, updated_at) AS version_no,
           lead(updated_at) OVER (PARTITION BY project_id, iid ORDER BY updated_at) AS next_at
    FROM {{issue_versions}}
), dimensions AS (
    WITH issues AS (SELECT project_id, version_no AS iid, labels FROM versions)
    SELECT iid AS version_no, unit, funding, status FROM {{ledger_dimensions}}
), runs AS (
    SELECT *, version_no - row_number() OVER (
                  PARTITION BY project_id, iid, state, unit, funding, status ORDER BY version_no) AS run
    FROM versions JOIN dimensions USING (version_no) WHERE NOT is_deleted
)
SELECT project_id, iid, min(updated_at) AS valid_from, list(next_at ORDER BY version_no)[-1] AS valid_to,
       state, unit, funding, status
FROM runs GROUP BY project_id, iid, state, unit, funding, status, run
