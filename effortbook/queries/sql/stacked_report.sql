-- The four datasets for each `report_id` of the relation `ledger`.
WITH by_unit AS (
    SELECT * REPLACE (coalesce(time_spent, 0) AS time_spent),
           date_trunc('month', time AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Helsinki')::DATE AS month
    FROM ledger WHERE unit <> ''
), savers AS (
    SELECT project_id, iid, max(time) AS latest,
           sum(coalesce(sum(time_spent), 0)) OVER curve AS spent, sum(sum(timesaved)) OVER curve AS saved
    FROM ledger GROUP BY report_id, project_id, iid HAVING sum(timesaved) > 0
    WINDOW curve AS (PARTITION BY report_id ORDER BY max(time), project_id, iid)
)
SELECT report_id AS project_id, 'unit_seconds' AS dataset, unit, NULL::VARCHAR AS author, NULL::DATE AS month,
       NULL::BIGINT AS iid, NULL::TIMESTAMP AS time, sum(time_spent)::DOUBLE AS value
FROM by_unit GROUP BY report_id, unit
UNION ALL
SELECT report_id, 'unit_month_days', unit, NULL, month, NULL, NULL, sum(time_spent) / 28800
FROM by_unit GROUP BY report_id, unit, month
UNION ALL
SELECT report_id, 'person_share_pct', unit, author, NULL, NULL, NULL,
       100 * sum(time_spent) / nullif(sum(sum(time_spent)) OVER (PARTITION BY report_id, author), 0)
FROM by_unit WHERE author <> '' GROUP BY report_id, unit, author
UNION ALL
SELECT project_id, unnest(['spent_h', 'saved_h']), NULL, NULL, NULL, iid, latest, unnest([spent, saved]) / 3600
FROM savers
