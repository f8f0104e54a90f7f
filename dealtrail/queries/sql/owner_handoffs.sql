WITH owned AS (
    SELECT
        *,
        lag(deal_owner) OVER deal AS from_owner,
        lead(step) OVER deal IS NULL AND new_stage IN ('Won', 'Invoiced') AS ends_won
    FROM (${placeable_events})
    WHERE deal_owner IS NOT NULL
    WINDOW deal AS (PARTITION BY deal_id ORDER BY step)
)
SELECT
    from_owner,
    to_owner,
    sum(times)::BIGINT AS handoffs,
    count(*) AS deal_count,
    count(wins.deal_id) AS won_deals,
    coalesce(sum(deal_value), 0) AS won_value
FROM (
    SELECT from_owner, deal_owner AS to_owner, deal_id, count(*) AS times
    FROM owned WHERE from_owner <> deal_owner GROUP BY ALL
)
LEFT JOIN (SELECT deal_id, deal_value FROM owned WHERE ends_won) AS wins USING (deal_id)
GROUP BY from_owner, to_owner
