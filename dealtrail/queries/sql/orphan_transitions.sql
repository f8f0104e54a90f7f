WITH known_then AS MATERIALIZED (
    FROM staged_deal_events WHERE _kafka_timestamp < TIMESTAMPTZ '2024-04-24 00:00:00Z'
),
stale AS (WITH staged_deal_events AS (FROM known_then) FROM (${dim_deals}))
SELECT deal_id, from_stage, to_stage, transitioned_at
FROM (${stage_transitions})
ANTI JOIN stale USING (deal_id)
WHERE deal_id IS NOT NULL
