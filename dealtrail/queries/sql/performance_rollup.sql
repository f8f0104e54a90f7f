SELECT
    ['owner_vertical', 'owner', 'vertical', 'all'][grouping(deal_owner, deal_vertical) + 1]
        AS grain,
    deal_owner,
    deal_vertical,
    count(*) AS total_deals,
    count(*) FILTER (deal_stage IN ('Won', 'Invoiced')) AS won_deals,
    count(*) FILTER (deal_stage = 'Lost') AS lost_deals,
    coalesce(sum(deal_value) FILTER (deal_stage IN ('Won', 'Invoiced')), 0) AS won_value,
    coalesce(sum(deal_value) FILTER (deal_stage IN ('Enquiry', 'Quoted')), 0) AS open_value,
    100 * won_deals / nullif(won_deals + lost_deals, 0) AS closed_win_rate
FROM (${dated_versions})
WHERE is_current AND deal_id IS NOT NULL
GROUP BY CUBE (deal_owner, deal_vertical)
HAVING total_deals > 0
