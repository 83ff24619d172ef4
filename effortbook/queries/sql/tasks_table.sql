SELECT project_id, iid, value AS task FROM {{classify_labels}} WHERE kind = 'task'
