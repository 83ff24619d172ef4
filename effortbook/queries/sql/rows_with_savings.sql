SELECT * FROM {{ledger_build}} QUALIFY sum(timesaved) OVER (PARTITION BY project_id, iid) > 0
