WITH sorted AS MATERIALIZED (${silver_quarantine}),
readings AS (
    SELECT
        events.*,
        doc ->> '$.deal_value_rm' AS amount_text,
        doc ->> '$.timestamp' AS time_text,
        CASE WHEN regexp_full_match(amount_text, 'RM \d{1,3}(,\d{3})*\.\d\d') THEN
            try_cast(replace(amount_text[4:], ',', '') AS DECIMAL(10, 2))
        END AS amount,
        CASE WHEN regexp_full_match(time_text, '\d{13}') THEN
            make_timestamp(time_text::BIGINT * 1000)::TIMESTAMPTZ
        END AS instant
    FROM (${first_arrivals}) AS events
    SEMI JOIN (FROM sorted WHERE destination = 'quarantine') USING (_kafka_partition, _kafka_offset)
),
repaired AS (
    SELECT
        _kafka_partition, _kafka_offset, event_id,
        coalesce(amount, deal_value_rm) AS deal_value_rm,
        coalesce(instant, event_timestamp) AS event_timestamp,
        amount IS NOT NULL OR instant IS NOT NULL AS is_repaired,
        CASE WHEN doc IS NULL THEN 'malformed_json' ELSE concat_ws(
            ',',
            if(event_id IS NULL, 'missing_event_id', NULL),
            if(deal_id IS NULL, 'missing_deal_id', NULL),
            if(coalesce(amount, deal_value_rm) IS NULL, 'missing_deal_value', NULL),
            if(new_stage IS NULL, 'missing_stage', NULL),
            if(coalesce(instant, event_timestamp) IS NULL, 'missing_timestamp', NULL),
            if(event_type = 'stage_changed' AND old_stage = new_stage, 'stage_unchanged', NULL)
        ) END AS reasons
    FROM readings
)
SELECT
    *,
    if(reasons = '', 'valid', 'quarantine') AS destination,
    (SELECT count(*) FROM sorted) - count(*) FILTER (reasons != '') OVER () AS valid_rows,
    count(*) FILTER (reasons != '') OVER () AS quarantine_rows
FROM repaired
