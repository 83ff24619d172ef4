WITH people AS (SELECT DISTINCT author FROM {{daily_funding_seconds}} WHERE strftime(day, '%Y-%m') = '2024-02')
SELECT * FROM {{month_timesheets}}
