WITH closings AS (
    FROM (${placeable_events})
    WHERE is_move AND new_stage IN ('Won', 'Invoiced', 'Lost')
    QUALIFY step = min(step) OVER (PARTITION BY deal_id)
)
SELECT
    days.deal_owner,
    close_date,
    count(*) FILTER (event_date = close_date) AS closed_today,
    count(*) AS closed_28d,
    count(*) FILTER (new_stage <> 'Lost') AS won_28d,
    coalesce(sum(deal_value) FILTER (new_stage <> 'Lost'), 0) AS won_value_28d,
    100 * won_28d / closed_28d AS win_rate_28d
FROM (SELECT DISTINCT deal_owner, event_date AS close_date FROM closings) AS days
JOIN closings ON closings.deal_owner IS NOT DISTINCT FROM days.deal_owner
    AND event_date BETWEEN close_date - 27 AND close_date
GROUP BY days.deal_owner, close_date
