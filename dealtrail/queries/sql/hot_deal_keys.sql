SELECT
    key_name, key_value, count(*) AS approx_rows,
    (sum(count(*)) OVER (PARTITION BY key_name))::BIGINT AS total_rows
FROM staged_deal_events UNPIVOT INCLUDE NULLS (key_value FOR key_name IN (deal_id, deal_owner))
GROUP BY key_name, key_value
QUALIFY 100 * approx_rows >= total_rows
