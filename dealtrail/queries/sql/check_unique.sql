SELECT model_name, column_name, cell AS bad_value, count(cell) AS row_count
FROM (${checked_values})
WHERE column_name = 'deal_surrogate_key' OR model_name NOT IN ('dim_deals', 'stage_transitions')
GROUP BY ALL
HAVING row_count > 1
