-- The marts' sizes, the headline figures and the callouts.
SELECT
    (SELECT count(*) FROM (${conversion_funnel})) AS funnel_rows,
    (SELECT count(*) FROM (${stage_velocity})) AS velocity_rows,
    (SELECT count(*) FROM (${rep_performance})) AS rep_rows,
    (SELECT count(*) FROM (${revenue_forecast})) AS forecast_rows,
    headline.*,
    drop_off_stage, drop_off_rate::DOUBLE AS drop_off_rate, bottleneck_count, forecast_deals
FROM (${headline_kpis}) AS headline, (${dashboard_callouts})
