SELECT
    deal_id, deal_owner, deal_name, deal_value, deal_stage, deal_vertical, valid_from,
    coalesce(weight, 0)::DECIMAL(11, 1) AS win_probability,
    (deal_value * win_probability)::DECIMAL(22, 3) AS weighted_value
FROM (${dim_deals})
LEFT JOIN (${stage_weights}) ON stage = deal_stage
WHERE is_current AND deal_stage <> 'Lost'
