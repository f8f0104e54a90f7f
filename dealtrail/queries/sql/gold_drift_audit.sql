WITH merged AS MATERIALIZED (
    FROM staged_deal_events
    WHERE make_timestamp(epoch_us(_kafka_timestamp))::DATE != DATE '2024-04-15'
),
copies AS (
    SELECT model_name, row_key, sum(is_stored) AS stored, sum(1 - is_stored) AS rebuilt
    FROM (
        SELECT *, 1 AS is_stored FROM (WITH staged_deal_events AS (FROM merged) FROM (${gold_rows}))
        UNION ALL SELECT *, 0 FROM (${gold_rows})
    )
    GROUP BY model_name, row_key, content
)
SELECT
    model_name, row_key,
    sum(stored)::BIGINT AS stored_rows,
    sum(rebuilt)::BIGINT AS rebuilt_rows,
    sum(greatest(rebuilt - stored, 0))::BIGINT AS missing_rows,
    sum(greatest(stored - rebuilt, 0))::BIGINT AS surplus_rows
FROM copies
GROUP BY model_name, row_key
HAVING missing_rows + surplus_rows > 0
