-- The owners that get a segment, without that segment.
SELECT deal_owner, total_deals, win_rate, avg_deal_value
FROM (${rep_performance})
WHERE deal_owner IS NOT NULL AND total_deals >= 5
