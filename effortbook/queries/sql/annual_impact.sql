SELECT CASE WHEN year IS NULL THEN 'all' WHEN unit1 IS NULL THEN 'year' ELSE 'unit' END AS level, year, unit1,
       count(*) AS project_count,
       coalesce(sum(duration_inferred_s), 0) / 28800 AS effort_d, coalesce(sum(timesaved), 0) / 28800 AS saved_d,
       coalesce(sum(projects), 0)::BIGINT AS projects, coalesce(sum(publications), 0)::BIGINT AS publications,
       coalesce(sum(software), 0)::BIGINT AS software, coalesce(sum(datasets), 0)::BIGINT AS datasets,
       coalesce(sum(outputs), 0)::BIGINT AS outputs,
       sum(timesaved) FILTER (timespent_s > 0)
           / sum(timespent_s) FILTER (timespent_s > 0 AND timesaved IS NOT NULL) AS multiplier
FROM (SELECT * REPLACE (coalesce(unit1, 'Unknown') AS unit1) FROM {{reported_projects}})
GROUP BY ROLLUP (year, unit1)
