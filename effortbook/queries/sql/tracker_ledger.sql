WITH chosen AS (
    SELECT project_id, path_with_namespace AS tracker FROM trackers
    WHERE name ILIKE '%central-desk%' OR path_with_namespace ILIKE '%central-desk%'
    QUALIFY count(*) OVER () = 1
)
SELECT tracker, ledger.* FROM chosen JOIN {{ledger_build}} ledger USING (project_id)
