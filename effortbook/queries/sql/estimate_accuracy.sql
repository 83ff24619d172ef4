SELECT coalesce(size, 'none') AS size, year1, count(*) AS project_count,
       list_sort(list(timespent_s / timeestimate_s))[(count(*) + 1) // 2] AS median_ratio,
       list_sort(list(timespent_s / timeestimate_s))[(9 * count(*) + 9) // 10] AS p90_ratio,
       100 * count(*) FILTER (timespent_s > timeestimate_s) / count(*) AS over_pct,
       sum(timespent_s) / sum(timeestimate_s) AS total_ratio
FROM {{project_dimensions}} WHERE state = 'closed' AND timeestimate_s > 0 AND timespent_s > 0 GROUP BY 1, 2
