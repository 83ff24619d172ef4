-- February 2024 for each author of the relation `people`.
WITH calendar AS (
    SELECT author, DATE '2024-02-01' + unnest(range(29))::INT AS day FROM people
), cells AS (
    SELECT author, day, funding, coalesce(net, 0) AS net
    FROM calendar
    JOIN (SELECT * FROM {{monthly_funding_charges}} WHERE month = DATE '2024-02-01') USING (author)
    LEFT JOIN {{daily_funding_seconds}} USING (author, day, funding)
)
SELECT author, day, funding, false AS is_base, net / 3600 AS hours FROM cells
UNION ALL
SELECT author, day, 'Base', true, (26100 - coalesce(sum(net), 0)) / 3600
FROM calendar LEFT JOIN cells USING (author, day) GROUP BY author, day
