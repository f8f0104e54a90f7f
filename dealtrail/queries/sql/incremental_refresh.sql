WITH offered_first AS MATERIALIZED (
    FROM deal_topic
    WHERE record_partition % 2 != 0 AND record_timestamp < TIMESTAMPTZ '2024-04-15 00:00:00Z'
)
SELECT 1 AS run_number, * FROM (
    WITH deal_topic AS (FROM offered_first), as_of(last_day) AS (VALUES (DATE '2024-04-14'))
    FROM (${refresh_totals})
)
UNION ALL
SELECT unnest([2, 3]), * FROM (
    WITH as_of(last_day) AS (VALUES (DATE '2024-04-30'))
    FROM (${refresh_totals})
)
