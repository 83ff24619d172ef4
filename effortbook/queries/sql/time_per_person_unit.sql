SELECT author, unit, sum(time_spent)::BIGINT AS time_spent
FROM {{ledger_build}} WHERE unit <> '' AND author <> '' GROUP BY author, unit
