-- Every row of the seven gold tables as text, with its key.
SELECT 'dim_deals' AS model_name, deal_id AS row_key, to_json(r)::VARCHAR AS content
FROM (${dim_deals}) AS r
UNION ALL SELECT 'stage_transitions', deal_id, to_json(r) FROM (${stage_transitions}) AS r
UNION ALL SELECT 'daily_deal_snapshot', deal_id, to_json(r) FROM (${daily_deal_snapshot}) AS r
UNION ALL SELECT 'conversion_funnel', stage, to_json(r) FROM (${conversion_funnel}) AS r
UNION ALL SELECT 'stage_velocity', stage, to_json(r) FROM (${stage_velocity}) AS r
UNION ALL SELECT 'rep_performance', deal_owner, to_json(r) FROM (${rep_performance}) AS r
UNION ALL SELECT 'revenue_forecast', deal_stage, to_json(r) FROM (${revenue_forecast}) AS r
