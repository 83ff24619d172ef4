SELECT d.author, day, sum(net) / 3600 AS funded_hours, (26100 - sum(net)) / 3600 AS base_hours,
       first(d.funding ORDER BY net DESC, d.funding) AS top_funding
FROM {{daily_funding_seconds}} d
JOIN {{monthly_funding_charges}} m
    ON m.author = d.author AND m.funding = d.funding AND m.month = date_trunc('month', day)
GROUP BY d.author, day HAVING sum(net) > 26100
