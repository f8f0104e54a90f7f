WITH assessed AS (
    SELECT
        *,
        CASE WHEN doc IS NULL THEN 'malformed_json' ELSE concat_ws(
            ',',
            if(event_id IS NULL, 'missing_event_id', NULL),
            if(deal_id IS NULL, 'missing_deal_id', NULL),
            if(deal_value_rm IS NULL, 'missing_deal_value', NULL),
            if(new_stage IS NULL, 'missing_stage', NULL),
            if(event_timestamp IS NULL, 'missing_timestamp', NULL),
            if(event_type = 'stage_changed' AND old_stage = new_stage, 'stage_unchanged', NULL)
        ) END AS reasons
    FROM (${first_arrivals})
)
SELECT
    _kafka_partition, _kafka_offset, event_id, deal_id,
    if(reasons = '', 'valid', 'quarantine') AS destination,
    reasons,
    if(reasons = '', NULL, raw_payload) AS raw_payload
FROM assessed
