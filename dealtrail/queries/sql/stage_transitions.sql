SELECT
    deal_id, deal_owner, deal_name, deal_value, deal_vertical,
    old_stage AS from_stage,
    new_stage AS to_stage,
    event_timestamp AS transitioned_at,
    (epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER deal)) // 3600000000
        AS hours_in_stage
FROM staged_deal_events
WHERE event_type IN ('deal_created', 'stage_changed', 'deal_lost')
WINDOW deal AS (
    PARTITION BY deal_id ORDER BY event_timestamp NULLS FIRST, _kafka_partition, _kafka_offset
)
QUALIFY event_type <> 'deal_created'
