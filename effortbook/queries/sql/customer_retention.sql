WITH active AS (
    SELECT DISTINCT address, year1 AS year, min(year1) OVER (PARTITION BY address) AS cohort_year
    FROM {{customer_projects}} JOIN {{project_dimensions}} USING (project_id, iid)
), cohorts AS (
    SELECT cohort_year, count(DISTINCT address) AS members FROM active GROUP BY cohort_year
)
SELECT cohort_year, year, count(*) AS customers, 100 * count(*) / members AS retained_pct
FROM active JOIN cohorts USING (cohort_year) GROUP BY cohort_year, year, members
