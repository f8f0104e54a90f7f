WITH weakest AS (
    FROM (${conversion_funnel})
    WHERE conversion_rate IS NOT NULL
    QUALIFY row_number() OVER (ORDER BY conversion_rate, stage_order) = 1
)
SELECT
    (SELECT stage FROM weakest) AS drop_off_stage,
    (SELECT conversion_rate FROM weakest) AS drop_off_rate,
    (SELECT count(*) FROM (${stage_velocity}) WHERE is_bottleneck) AS bottleneck_count,
    (SELECT coalesce(sum(deal_count), 0)::BIGINT FROM (${revenue_forecast})) AS forecast_deals,
    (SELECT coalesce(sum(total_deals), 0)::BIGINT FROM (${rep_performance})) AS total_deals
