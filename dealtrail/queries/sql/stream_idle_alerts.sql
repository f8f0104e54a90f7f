WITH silences AS (
    SELECT
        deal_id, event_timestamp AS idle_since, new_stage AS deal_stage, deal_owner,
        lead(event_timestamp) OVER (PARTITION BY deal_id ORDER BY step) AS resumed_at,
        coalesce(epoch_us(resumed_at), epoch_us(TIMESTAMP '2024-05-01')) - epoch_us(idle_since)
            AS micros
    FROM (${placeable_events})
    WHERE event_date < DATE '2024-05-01'
)
SELECT * EXCLUDE (micros), micros // 3600000000 AS idle_hours
FROM silences
WHERE deal_stage IN ('Enquiry', 'Quoted') AND micros > 168 * 3600000000
