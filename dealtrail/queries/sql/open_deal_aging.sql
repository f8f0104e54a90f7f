WITH deals AS (
    SELECT
        deal_id, new_stage AS deal_stage, deal_owner, deal_value,
        coalesce(max(event_timestamp) FILTER (is_boundary) OVER deal,
        min(event_timestamp) OVER deal)
            AS entered_at
    FROM (${placeable_events})
    WHERE event_date < DATE '2024-05-01'
    WINDOW deal AS (PARTITION BY deal_id)
    QUALIFY step = max(step) OVER deal
),
usual AS (
    SELECT from_stage, median(hours_in_stage) AS usual_hours
    FROM (${stage_transitions}) GROUP BY ALL
)
SELECT
    deals.*,
    (epoch_us(TIMESTAMP '2024-05-01') - epoch_us(entered_at)) // 3600000000 AS hours_waiting,
    usual_hours,
    coalesce(hours_waiting > 1.5 * usual_hours, false) AS is_stalled
FROM deals
LEFT JOIN usual ON from_stage = deal_stage
WHERE deal_stage IN ('Enquiry', 'Quoted')
