SELECT project_id, iid, value AS label_name FROM {{classify_labels}} WHERE kind = 'other'
