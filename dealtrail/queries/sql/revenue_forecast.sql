SELECT
    deal_stage,
    stage_order,
    count(DISTINCT deal_id) AS deal_count,
    sum(deal_value)::DECIMAL(20, 2) AS total_value,
    win_probability,
    round(sum(weighted_value), 2)::DECIMAL(32, 2) AS weighted_value
FROM (${current_deal_weights})
LEFT JOIN (${stage_weights}) ON stage = deal_stage
GROUP BY ALL
