SELECT author, day, funding, entries, net / 3600 AS hours FROM {{daily_funding_seconds}}
