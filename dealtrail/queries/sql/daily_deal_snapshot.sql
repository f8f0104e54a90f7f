WITH as_of(last_day) AS (VALUES (DATE '2024-04-30'))
FROM (${snapshot_as_of})
