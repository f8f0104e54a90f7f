WITH known_then AS MATERIALIZED (
    FROM staged_deal_events WHERE _kafka_timestamp < TIMESTAMPTZ '2024-04-01 00:00:00Z'
)
SELECT 1 AS export_number, *
FROM (WITH staged_deal_events AS (FROM known_then) FROM (${dashboard_summary}))
UNION ALL
SELECT 2, * FROM (${dashboard_summary})
