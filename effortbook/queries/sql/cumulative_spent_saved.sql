SELECT project_id, iid, time, unnest(['spent_h', 'saved_h']) AS variable, unnest([spent, saved]) / 3600 AS value
FROM (SELECT *, sum(spent_s) OVER curve AS spent, sum(saved_s) OVER curve AS saved
      FROM {{project_totals}} WINDOW curve AS (ORDER BY time, project_id, iid))
