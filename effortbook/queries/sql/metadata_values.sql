-- Contacts, supervisors and summaries with the UTC time of their note.
WITH lines AS {{text_lines}},
     commands(name, type, pattern) AS (VALUES
         ('contact', 'list', '/contacts?'), ('supervisor', 'list', '/supervisors?'), ('summary', 'str', '/summary'))
SELECT * FROM {{command_values}}
