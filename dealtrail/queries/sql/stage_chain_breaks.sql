SELECT
    _kafka_partition, _kafka_offset, deal_id, event_timestamp, event_type,
    lag(new_stage) OVER (PARTITION BY deal_id ORDER BY step) AS previous_stage,
    old_stage,
    new_stage,
    CASE
        WHEN step = 1 AND event_type IS DISTINCT FROM 'deal_created' THEN 'no_creation'
        WHEN step > 1 AND event_type = 'deal_created' THEN 'recreated'
        WHEN step > 1 AND old_stage IS DISTINCT FROM previous_stage THEN 'stage_mismatch'
        WHEN previous_stage IN ('Invoiced', 'Lost') AND new_stage <> previous_stage THEN 'reopened'
    END AS problem
FROM (${placeable_events})
QUALIFY problem IS NOT NULL
