SELECT
    deal_id,
    count(*) FILTER (change > 0) AS raises,
    count(*) FILTER (change < 0) AS cuts,
    first(deal_value ORDER BY step) AS opening_amount,
    last(deal_value ORDER BY step) AS latest_amount,
    last(new_stage ORDER BY step) AS latest_stage,
    greatest(max(-change), 0)::DECIMAL(11, 2) AS largest_cut,
    (latest_amount - opening_amount)::DECIMAL(11, 2) AS net_change,
    net_change::DOUBLE / opening_amount::DOUBLE AS change_share
FROM (
    SELECT *, deal_value - lag(deal_value) OVER (PARTITION BY deal_id ORDER BY step) AS change
    FROM (${placeable_events})
    WHERE deal_value > 0
)
GROUP BY deal_id
HAVING raises + cuts > 0
