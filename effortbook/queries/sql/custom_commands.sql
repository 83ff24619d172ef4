WITH lines AS {{text_lines}},
     commands(name, type, pattern) AS (VALUES
         ('trained', 'int', '/trained'), ('computesaved', 'time', '/computesaved'), ('grant', 'str', '/grant'),
         ('grants', 'list', '/grants'), ('keyword', 'list', '/keywords?'))
SELECT project_id, iid, note_id, line_no::INT AS line_no, name, item_no::INT AS item_no, number AS number_value,
       CASE WHEN type IN ('str', 'list') THEN text END AS text_value
FROM {{command_values}}
