WITH deals AS (
    SELECT *, list(new_stage) OVER (PARTITION BY deal_id) AS stages_seen
    FROM (
        SELECT DISTINCT deal_id, new_stage, is_last,
            if(is_last, deal_value, NULL) AS deal_value, if(is_last, deal_vertical, NULL)
                AS deal_vertical
        FROM (${placeable_events})
    )
    QUALIFY is_last
)
SELECT
    deal_vertical,
    stage,
    count(*) FILTER (stage IN stages_seen AND new_stage IN ('Invoiced', 'Lost')) AS closed_deals,
    count(*) FILTER (stage IN stages_seen AND new_stage = 'Invoiced') AS invoiced_deals,
    if(closed_deals = 0, weight::DOUBLE, invoiced_deals / closed_deals) AS learned_probability,
    count(*) FILTER (new_stage = stage) AS current_deals,
    coalesce(sum(deal_value) FILTER (new_stage = stage), 0) AS current_value,
    current_value * learned_probability AS learned_value
FROM deals
JOIN (${stage_weights}) ON stage <> 'Invoiced'
GROUP BY deal_vertical, stage, weight
