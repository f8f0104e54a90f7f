WITH staged_deal_events AS MATERIALIZED (${refreshed_events}),
sizes AS (${gold_build})
SELECT
    report.*,
    row_count AS model_rows,
    (SELECT count(*) FROM (${bronze_schema_evolution})) AS bronze_rows,
    (SELECT count(*) FROM staged_deal_events) AS silver_rows,
    (SELECT row_count FROM sizes WHERE model_name = 'daily_deal_snapshot') AS snapshot_rows
FROM (${gold_quality_report}) AS report
JOIN sizes USING (model_name)
WHERE EXISTS (FROM staged_deal_events)
