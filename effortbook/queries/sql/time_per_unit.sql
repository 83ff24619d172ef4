SELECT unit, coalesce(sum(time_spent), 0)::BIGINT AS time_spent FROM {{ledger_build}} WHERE unit <> '' GROUP BY unit
