WITH cells AS (
    SELECT 'dim_deals' AS model, deal_id AS label, deal_value::DECIMAL(38, 2) AS measure
    FROM (${dim_deals})
    UNION ALL SELECT 'stage_transitions', deal_id, deal_value FROM (${stage_transitions})
    UNION ALL SELECT 'daily_deal_snapshot', deal_id, deal_value FROM (${daily_deal_snapshot})
    UNION ALL SELECT 'conversion_funnel', stage, deal_entered FROM (${conversion_funnel})
    UNION ALL SELECT 'stage_velocity', stage, deal_count FROM (${stage_velocity})
    UNION ALL SELECT 'rep_performance', deal_owner, total_value FROM (${rep_performance})
    UNION ALL SELECT 'revenue_forecast', deal_stage, weighted_value FROM (${revenue_forecast})
)
SELECT
    model_name, count(model) AS row_count, count(DISTINCT label) AS distinct_keys,
    sum(measure) AS measure_total
FROM unnest([
    'dim_deals', 'stage_transitions', 'daily_deal_snapshot', 'conversion_funnel', 'stage_velocity',
    'rep_performance', 'revenue_forecast'
]) AS models(model_name)
LEFT JOIN cells ON model = model_name
GROUP BY model_name
