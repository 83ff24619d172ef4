-- The KPIs reported in the relation `lines`.
WITH commands(name, type, pattern) AS (VALUES
    ('timesaved', 'time', '/timesaved'), ('timesaved', 'time', 'time saved'),
    ('projects', 'int', '/projects'), ('projects', 'int', 'ongoing projects'),
    ('publications', 'int', '/publications'), ('publications', 'int', 'publications'),
    ('software', 'int', '/software'),
    ('datasets', 'int', '/datasets'),
    ('outputs', 'int', '/outputs'), ('outputs', 'int', 'open outputs'), ('outputs', 'int', '/openoutputs'))
SELECT * FROM {{command_values}}
