WITH offsets AS (
    SELECT _kafka_partition, _kafka_offset, count(*) AS copies FROM raw_deal_events GROUP BY ALL
)
SELECT
    _kafka_partition,
    lag(_kafka_offset) OVER (PARTITION BY _kafka_partition ORDER BY _kafka_offset) + 1
        AS first_offset,
    _kafka_offset - 1 AS last_offset,
    'missing' AS problem,
    _kafka_offset - first_offset AS affected_records
FROM offsets
QUALIFY affected_records > 0
UNION ALL
SELECT _kafka_partition, min(_kafka_offset), max(_kafka_offset), 'repeated', sum(copies - 1)::BIGINT
FROM (
    SELECT *, _kafka_offset - rank() OVER (PARTITION BY _kafka_partition ORDER BY _kafka_offset)
        AS island
    FROM offsets
    WHERE copies > 1
)
GROUP BY _kafka_partition, island
