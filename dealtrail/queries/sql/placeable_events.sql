-- The events with a deal and a time, numbered per deal in the order in which they happened.
SELECT
    *,
    make_timestamp(epoch_us(event_timestamp))::DATE AS event_date,
    coalesce(event_type IN ('stage_changed', 'deal_lost'), false) AS is_move,
    coalesce(event_type IN ('deal_created', 'stage_changed', 'deal_lost'), false) AS is_boundary,
    row_number() OVER (
        PARTITION BY deal_id ORDER BY event_timestamp, _kafka_partition, _kafka_offset
    ) AS step,
    step = count(*) OVER (PARTITION BY deal_id) AS is_last
FROM staged_deal_events
WHERE deal_id IS NOT NULL AND event_timestamp IS NOT NULL
