SELECT
    event_id,
    count(*) AS copies,
    count(DISTINCT (_kafka_partition, _kafka_offset)) AS deliveries,
    count(DISTINCT (
        deal_id, event_type, owner, deal_name, deal_value_rm, old_stage, new_stage, event_timestamp,
        metadata_source, metadata_vertical
    )) > 1 AS is_conflicting,
    min(_kafka_timestamp) AS first_seen,
    max(_kafka_timestamp) AS last_seen
FROM (${parsed_events})
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING copies > 1
