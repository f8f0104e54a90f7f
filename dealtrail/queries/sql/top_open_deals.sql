SELECT
    deal_owner,
    (row_number() OVER (PARTITION BY deal_owner ORDER BY weighted_value DESC, deal_id))::INT
        AS deal_rank,
    deal_id, deal_name, deal_stage, deal_value, weighted_value
FROM (${current_deal_weights})
WHERE deal_id IS NOT NULL AND valid_from IS NOT NULL AND deal_value IS NOT NULL
    AND deal_stage IN ('Enquiry', 'Quoted')
QUALIFY deal_rank <= 5
