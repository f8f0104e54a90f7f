WITH known_then AS MATERIALIZED (
    FROM staged_deal_events WHERE _kafka_timestamp < TIMESTAMPTZ '2024-04-01 00:00:00Z'
),
first_state AS (
    WITH staged_deal_events AS (FROM known_then)
    FROM (${daily_deal_snapshot}) WHERE snapshot_date <= DATE '2024-03-31'
),
final_state AS (${daily_deal_snapshot})
SELECT
    coalesce(f.snapshot_date, l.snapshot_date) AS snapshot_date,
    count(f.snapshot_date) AS rows_before,
    count(l.snapshot_date) AS rows_after,
    count(*) FILTER (f IS DISTINCT FROM l) AS changed_deals,
    coalesce(sum(l.deal_value), 0) AS value_after
FROM first_state AS f
FULL JOIN final_state AS l
    ON f.snapshot_date = l.snapshot_date AND f.deal_id IS NOT DISTINCT FROM l.deal_id
GROUP BY 1
