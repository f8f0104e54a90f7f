SELECT
    deal_owner,
    first(deal_owner) OVER (
        PARTITION BY lower(nfc_normalize(trim(deal_owner))) ORDER BY total_deals DESC, deal_owner
    ) AS usual_name,
    total_deals,
    won_value
FROM (${rep_performance})
QUALIFY deal_owner <> usual_name
