WITH changes AS (FROM (${placeable_events}) WHERE event_type = 'stage_changed')
SELECT
    quotes._kafka_partition, quotes._kafka_offset, quotes.deal_id,
    quotes.event_timestamp AS quoted_at,
    quotes.deal_value AS quoted_value,
    wins.event_timestamp AS won_at,
    wins.deal_value AS won_value,
    (epoch_us(won_at) - epoch_us(quoted_at)) // 3600000000 AS hours_to_win
FROM (FROM changes WHERE new_stage = 'Quoted') AS quotes
LEFT JOIN (FROM changes WHERE new_stage = 'Won') AS wins ON wins.deal_id = quotes.deal_id
    AND wins.event_timestamp
        BETWEEN quotes.event_timestamp AND quotes.event_timestamp + INTERVAL 336 HOUR
QUALIFY row_number() OVER (PARTITION BY quotes.deal_id, quotes.step ORDER BY wins.step) = 1
