WITH trips AS (
    SELECT
        event_id,
        [deal_id, event_type, new_stage, metadata.vertical] AS texts,
        deal_value_rm AS sent,
        try_cast(round(try_cast(deal_value_rm::VARCHAR AS DECIMAL(38, 18)), 2) AS DECIMAL(10, 2))
            AS landed
    FROM crm_outbox
)
SELECT
    event_id,
    count(*) AS sent_rows,
    count(*) AS landed_rows,
    count(*) FILTER (NOT EXISTS (
        FROM trips AS other
        WHERE other.event_id IS NOT DISTINCT FROM trips.event_id
            AND other.texts IS NOT DISTINCT FROM trips.texts
            AND other.landed::DOUBLE IS NOT DISTINCT FROM trips.sent
    )) AS altered_rows,
    coalesce(sum(landed), 0) AS landed_value
FROM trips
GROUP BY event_id
