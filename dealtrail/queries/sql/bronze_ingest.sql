-- Without the time of loading.
SELECT * EXCLUDE (_kafka_timestamp_type) FROM (${topic_as_bronze})
