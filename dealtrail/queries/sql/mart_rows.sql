-- Every row of the four marts, with its figures as JSON.
SELECT 'conversion_funnel' AS mart, stage AS row_label, to_json(mart_row) AS figures
FROM (${conversion_funnel}) AS mart_row
UNION ALL SELECT 'stage_velocity', stage, to_json(mart_row) FROM (${stage_velocity}) AS mart_row
UNION ALL SELECT 'rep_performance', deal_owner, to_json(mart_row)
FROM (${rep_performance}) AS mart_row
UNION ALL SELECT 'revenue_forecast', deal_stage, to_json(mart_row)
FROM (${revenue_forecast}) AS mart_row
