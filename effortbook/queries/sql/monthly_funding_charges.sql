SELECT author, date_trunc('month', day)::DATE AS month, funding,
       sum(net) / 3600 AS hours, count(*) FILTER (net > 0) AS days_worked
FROM {{daily_funding_seconds}} WHERE funding NOT IN ('Unit', 'unknown')
GROUP BY ALL HAVING days_worked > 0
