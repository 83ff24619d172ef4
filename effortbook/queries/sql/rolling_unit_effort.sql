WITH known AS (
    SELECT unit, month, round(days * 28800)::BIGINT AS net FROM {{time_per_unit_month}}
), months AS (
    SELECT unit, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM known GROUP BY unit
)
SELECT unit, m.month,
       coalesce(sum(net) FILTER (k.month = m.month), 0) / 28800 AS days,
       coalesce(sum(net) FILTER (date_diff('month', k.month, m.month) BETWEEN 0 AND 11), 0) / 28800 AS days_12m,
       CASE WHEN date_diff('month', min(k.month), m.month) >= 12 THEN
           sum(CASE date_diff('month', k.month, m.month) WHEN 0 THEN net WHEN 12 THEN -net ELSE 0 END) / 28800
       END AS change_d
FROM months m JOIN known k USING (unit) GROUP BY unit, m.month
