SELECT * EXCLUDE (stage_order), (total_value - weighted_value)::DECIMAL(32, 2) AS discounted_value
FROM (${revenue_forecast})
WHERE deal_stage IN ('Enquiry', 'Quoted')
