SELECT
    deal_id, deal_owner, deal_name, deal_value, new_stage AS deal_stage, deal_vertical,
    min(event_timestamp) OVER (PARTITION BY deal_id) AS first_event_at,
    event_timestamp AS last_event_at,
    step AS event_count
FROM (${placeable_events})
QUALIFY is_last
