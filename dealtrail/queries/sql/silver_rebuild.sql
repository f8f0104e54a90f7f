-- Without the time of the rebuild.
SELECT
    * EXCLUDE (is_malformed, record_key, raw_payload, doc),
    concat_ws(
        ',',
        CASE WHEN is_malformed THEN 'malformed_json'
            WHEN event_id IS NULL THEN 'missing_event_id' END,
        if(deal_value_rm IS NULL, 'missing_deal_value', NULL),
        if(new_stage IS NULL, 'missing_stage', NULL),
        if(event_timestamp IS NULL, 'missing_timestamp', NULL),
        if(event_type = 'stage_changed' AND old_stage = new_stage, 'stage_unchanged', NULL)
    ) AS quality_flags
FROM (${first_arrivals})
