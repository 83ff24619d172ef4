SELECT *, 100 * time_spent / nullif(sum(time_spent) OVER (PARTITION BY author), 0) AS share_pct
FROM {{time_per_person_unit}}
