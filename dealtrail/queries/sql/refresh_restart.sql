WITH staged_deal_events AS MATERIALIZED (${refreshed_events})
SELECT unnest([2, 3]) AS run_number, *
FROM (
    FROM (${gold_build})
    UNION ALL SELECT 'bronze', count(*), count(DISTINCT deal_id), NULL
    FROM (${bronze_schema_evolution})
    UNION ALL SELECT 'silver', count(*), count(DISTINCT deal_id), sum(deal_value)
    FROM staged_deal_events
)
WHERE EXISTS (FROM staged_deal_events)
