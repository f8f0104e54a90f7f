WITH days AS (
    SELECT
        snapshot_date,
        deal_stage,
        count(*) AS deal_count,
        coalesce(sum(deal_value), 0) AS total_value,
        round(total_value * weight, 2)::DECIMAL(38, 2) AS weighted_value
    FROM (${daily_deal_snapshot})
    JOIN (${stage_weights}) ON stage = deal_stage
    GROUP BY snapshot_date, deal_stage, weight
)
SELECT days.*, days.weighted_value - coalesce(earlier.weighted_value, 0) AS week_change
FROM days
LEFT JOIN days AS earlier
    ON earlier.deal_stage = days.deal_stage AND earlier.snapshot_date = days.snapshot_date - 7
