-- Every value of every checked column of the gold models, as text.
SELECT 'dim_deals' AS model_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM (
    SELECT deal_surrogate_key, deal_id, deal_stage, deal_value, is_current FROM (${dim_deals})
)) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'stage_transitions', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM (
    SELECT deal_id, from_stage, to_stage, hours_in_stage FROM (${stage_transitions})
)) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'conversion_funnel', 'stage', stage FROM (${conversion_funnel})
UNION ALL SELECT 'stage_velocity', 'stage', stage FROM (${stage_velocity})
UNION ALL SELECT 'rep_performance', 'deal_owner', deal_owner FROM (${rep_performance})
UNION ALL SELECT 'revenue_forecast', 'deal_stage', deal_stage FROM (${revenue_forecast})
