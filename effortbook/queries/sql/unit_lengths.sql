-- Seconds per work-time unit.
SELECT * FROM (VALUES ('mo', 576000), ('w', 144000), ('d', 28800), ('h', 3600), ('m', 60), ('s', 1)) AS t(unit, length)
