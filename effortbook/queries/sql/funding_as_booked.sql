WITH new_issues AS {{merged_issues}}, new_notes AS {{merged_notes}}, history AS {{issue_history}},
     booked AS (
         WITH issues AS (SELECT * FROM new_issues), notes AS (SELECT * FROM new_notes)
         SELECT t.*, created_at FROM {{timespent_table}} t JOIN notes USING (note_id) WHERE timespent_s IS NOT NULL),
     funded AS (
         SELECT yearmonth, timespent_s,
                coalesce(arg_max(funding, valid_from) FILTER (valid_from <= created_at),
                         arg_min(funding, valid_from)) AS funding_then,
                arg_max(funding, valid_from) AS funding_now
         FROM booked JOIN history USING (project_id, iid) GROUP BY note_id, yearmonth, timespent_s)
SELECT yearmonth, funding_then, funding_now, count(*) AS entries, sum(timespent_s) / 3600 AS hours
FROM funded GROUP BY ALL
