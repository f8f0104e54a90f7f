SELECT deal_id, deal_owner, deal_value, valid_from
FROM (${dim_deals})
ANTI JOIN (FROM (${stage_transitions}) WHERE to_stage = 'Lost') USING (deal_id)
WHERE is_current AND deal_stage = 'Lost'
