-- The waiting topic records as bronze rows, without the time of loading.
SELECT
    decode(record_key) AS deal_id,
    decode(record_value) AS raw_payload,
    topic,
    record_partition AS _kafka_partition,
    record_offset AS _kafka_offset,
    record_timestamp AS _kafka_timestamp,
    timestamp_type AS _kafka_timestamp_type
FROM deal_topic
