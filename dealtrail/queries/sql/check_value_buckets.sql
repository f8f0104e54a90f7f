SELECT deal_owner, total_value, (won_value + lost_value + open_value)::DECIMAL(24, 2) AS parts_value
FROM (${rep_performance})
WHERE parts_value <> total_value
