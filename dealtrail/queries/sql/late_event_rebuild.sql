WITH first_history AS (WITH staged_deal_events AS (${staging_view}) FROM (${dim_deals})),
final_history AS (WITH staged_deal_events AS (${refreshed_events}) FROM (${dim_deals}))
SELECT *, to_json(final_history)
    IN (SELECT to_json(first_history) FROM first_history) AS is_unchanged
FROM final_history
