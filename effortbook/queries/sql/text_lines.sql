-- Every line of the descriptions and of the notes of existing issues.
SELECT * FROM {{note_lines}} SEMI JOIN issues USING (project_id, iid)
UNION ALL
SELECT project_id, iid, NULL, NULL, generate_subscripts(lines, 1), unnest(lines)
FROM (SELECT *, string_split(description, chr(10)) AS lines FROM issues)
