-- A rebuild's checks and totals, with the snapshot up to the day in the table `as_of`.
WITH staged_deal_events AS MATERIALIZED (${refreshed_events}),
days AS (SELECT count(*) AS size, sum(deal_value) AS total FROM (${snapshot_as_of}))
SELECT
    report.*,
    row_count AS model_rows,
    (SELECT count(*) FROM (${bronze_schema_evolution})) AS bronze_rows,
    (SELECT count(*) FROM staged_deal_events) AS silver_rows,
    days.size AS snapshot_rows,
    measure_total,
    (SELECT sum(hours_in_stage)::BIGINT FROM (${stage_transitions})) AS hours_total,
    days.total AS snapshot_total
FROM (${gold_quality_report}) AS report JOIN (${gold_build}) USING (model_name), days
WHERE EXISTS (FROM staged_deal_events)
