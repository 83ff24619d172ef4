SELECT project_id, iid, note_id, line_no::INT AS line_no, item_no::INT AS item_no,
       name AS metadata_name, text AS metadata_value,
       created_at AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Helsinki' AS time_metadata
FROM {{metadata_values}}
