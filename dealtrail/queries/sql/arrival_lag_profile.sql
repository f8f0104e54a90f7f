WITH arrivals AS (
    SELECT
        metadata_source,
        (epoch_us(_kafka_timestamp) - epoch_us(event_timestamp)) / 1000000 AS lag_seconds,
        deal_id IS NOT NULL AND event_timestamp < max(event_timestamp) OVER (
            PARTITION BY deal_id ORDER BY _kafka_timestamp, _kafka_partition, _kafka_offset
        ) AS is_overtaken
    FROM staged_deal_events
)
SELECT
    metadata_source,
    CASE
        WHEN lag_seconds IS NULL THEN 'undated'
        WHEN lag_seconds < 0 THEN 'ahead'
        WHEN lag_seconds < 60 THEN 'minute'
        WHEN lag_seconds < 3600 THEN 'hour'
        WHEN lag_seconds < 24 * 3600 THEN 'day'
        WHEN lag_seconds < 168 * 3600 THEN 'week'
        ELSE 'longer'
    END AS lag_band,
    count(*) AS event_count,
    event_count / sum(event_count) OVER (PARTITION BY metadata_source) AS source_share,
    max(lag_seconds) AS max_lag_seconds,
    count(*) FILTER (is_overtaken) AS out_of_order
FROM arrivals
GROUP BY metadata_source, lag_band
