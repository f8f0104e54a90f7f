-- Each stay in an unfinished stage, with its end and its whole hours if it has ended.
SELECT
    *,
    new_stage AS stage,
    lead(event_timestamp) OVER (PARTITION BY deal_id ORDER BY step) AS left_at,
    (epoch_us(left_at) - epoch_us(event_timestamp)) // 3600000000 AS actual_hours
FROM (${placeable_events})
WHERE is_boundary
QUALIFY new_stage IN ('Enquiry', 'Quoted', 'Won')
