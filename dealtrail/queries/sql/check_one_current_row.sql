SELECT deal_id, count(*) FILTER (is_current) AS current_rows, count(*) AS versions
FROM (${dim_deals})
GROUP BY deal_id
HAVING current_rows <> 1
