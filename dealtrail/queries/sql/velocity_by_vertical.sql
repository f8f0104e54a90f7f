SELECT
    date_trunc('month', make_timestamp(epoch_us(transitioned_at)))::DATE AS month_start,
    deal_vertical,
    from_stage AS stage,
    count(*) AS visits,
    median(hours_in_stage) / 24 AS median_days,
    quantile_cont(hours_in_stage, 0.9) / 24 AS p90_days,
    2 * median(hours_in_stage) * count(*) OVER peers > 3 * sum(median(hours_in_stage)) OVER peers
        AS is_bottleneck
FROM (${stage_transitions})
WHERE hours_in_stage IS NOT NULL AND from_stage IN ('Enquiry', 'Quoted', 'Won')
GROUP BY month_start, deal_vertical, from_stage
WINDOW peers AS (PARTITION BY month_start, deal_vertical)
