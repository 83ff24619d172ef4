"""Query catalogue: each job and query is a function that takes a Spark session and a folder of input tables.

Queries that publish data take an `output` folder, which defaults to a new folder under
`spark.checkpoint.dir`. `tracker` is a substring of a single tracker's name, and `zone` is the teams' time zone.
Defaults for the other parameters are defined in `effortbook.queries.defaults`.
"""
