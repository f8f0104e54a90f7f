SELECT * FROM (${dim_deals}) WHERE deal_value <= 0
