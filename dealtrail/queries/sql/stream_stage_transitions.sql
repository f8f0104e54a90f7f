SELECT
    _kafka_partition, _kafka_offset, deal_id,
    old_stage AS from_stage,
    new_stage AS to_stage,
    event_timestamp AS transitioned_at,
    (epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER deal)) // 3600000000
        AS hours_in_stage
FROM (${placeable_events})
WHERE is_boundary
WINDOW deal AS (PARTITION BY deal_id ORDER BY step)
QUALIFY is_move
