SELECT author, day, funding, net / 3600 AS hours FROM {{daily_funding_seconds}}
