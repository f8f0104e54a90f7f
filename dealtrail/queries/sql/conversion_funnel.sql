SELECT
    stage,
    stage_order,
    count(DISTINCT deal_id) AS deal_entered,
    lead(deal_entered) OVER (ORDER BY stage_order) AS next_stage_entered,
    ((20000 * next_stage_entered + deal_entered) // (2 * nullif(deal_entered, 0)) * 0.01)
        ::DECIMAL(27, 2) AS conversion_rate
FROM (${stage_arrivals} UNION ALL SELECT NULL, NULL, 'Enquiry', 1)
GROUP BY stage, stage_order
