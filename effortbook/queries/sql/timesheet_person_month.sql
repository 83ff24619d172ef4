WITH people AS (SELECT 'Ilvane Torrusk' AS author)
SELECT * EXCLUDE (author) FROM {{month_timesheets}}
