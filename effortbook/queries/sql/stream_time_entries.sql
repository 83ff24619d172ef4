SELECT * FROM {{time_entries}} WHERE seconds IS NOT NULL
