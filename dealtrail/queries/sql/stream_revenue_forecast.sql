SELECT
    deal_vertical,
    deal_stage,
    count(*) AS deal_count,
    coalesce(sum(deal_value), 0) AS total_value,
    round(coalesce(sum(deal_value * weight), 0), 2)::DECIMAL(38, 2) AS weighted_value
FROM (${stream_latest_deal_state})
LEFT JOIN (${stage_weights}) ON stage = deal_stage
WHERE deal_stage <> 'Lost'
GROUP BY deal_vertical, deal_stage
