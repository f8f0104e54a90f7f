WITH usable AS (${placeable_events}),
creations AS (
    FROM usable WHERE event_type = 'deal_created'
    QUALIFY step = min(step) OVER (PARTITION BY deal_id)
)
SELECT
    date_trunc('week', creations.event_date)::DATE AS cohort_week,
    creations.deal_vertical,
    count(DISTINCT deal_id) AS deal_count,
    count(DISTINCT deal_id) FILTER (moves.new_stage = 'Quoted') AS quoted_deals,
    count(DISTINCT deal_id) FILTER (moves.new_stage = 'Won') AS won_deals,
    count(DISTINCT deal_id) FILTER (moves.new_stage = 'Invoiced') AS invoiced_deals,
    count(DISTINCT deal_id) FILTER (moves.new_stage = 'Lost') AS lost_deals,
    count(DISTINCT deal_id) FILTER (
        moves.new_stage = 'Won' AND moves.event_timestamp
            BETWEEN creations.event_timestamp AND creations.event_timestamp + INTERVAL 336 HOUR
    ) AS won_within_14_days,
    won_deals / deal_count AS win_share
FROM creations
LEFT JOIN (FROM usable WHERE is_move) AS moves USING (deal_id)
GROUP BY 1, 2
