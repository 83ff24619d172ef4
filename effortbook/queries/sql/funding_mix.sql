SELECT * EXCLUDE (net), 100 * net / nullif(sum(net) OVER (PARTITION BY unit1, year), 0) AS share_pct
FROM (SELECT coalesce(unit1, 'Unknown') AS unit1, year(time_spentat)::INT AS year,
             coalesce(funding, 'Unknown') AS funding, sum(t.timespent_s) / 28800 AS days,
             count(DISTINCT (project_id, iid)) AS project_count, sum(t.timespent_s) AS net
      FROM {{timespent_table}} t JOIN {{project_dimensions}} USING (project_id, iid)
      WHERE t.timespent_s IS NOT NULL GROUP BY 1, 2, 3)
