-- The first copy of each parsed event.
SELECT * FROM (${parsed_events})
QUALIFY 1 = CASE
    WHEN event_id IS NULL THEN row_number() OVER (PARTITION BY _kafka_partition, _kafka_offset)
    ELSE row_number() OVER (
        PARTITION BY event_id ORDER BY _kafka_timestamp, _kafka_partition, _kafka_offset
    )
END
