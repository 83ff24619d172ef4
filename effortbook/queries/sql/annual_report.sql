WITH ledger AS (
    SELECT *, NULL::BIGINT AS report_id FROM {{ledger_build}}
    WHERE year(time AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Helsinki') = 2023
)
SELECT * FROM {{stacked_report}}
