WITH raw_deal_events AS (${topic_as_bronze}),
records AS (
    SELECT *, event_type = 'stage_changed' AND old_stage = new_stage AS changes_nothing
    FROM (${parsed_events})
)
SELECT
    to_timestamp(floor(epoch(_kafka_timestamp) / 3600) * 3600) AS hour_start,
    count(*) AS record_count,
    count(*) FILTER (
        event_id IS NULL OR deal_value_rm IS NULL OR new_stage IS NULL OR event_timestamp IS NULL
        OR changes_nothing
    ) AS flagged_records,
    count(*) FILTER (is_malformed) AS malformed_json,
    count(*) FILTER (event_id IS NULL AND NOT is_malformed) AS missing_event_id,
    count(*) - count(deal_value_rm) AS missing_deal_value,
    count(*) - count(new_stage) AS missing_stage,
    count(*) - count(event_timestamp) AS missing_timestamp,
    count(*) FILTER (changes_nothing) AS stage_unchanged,
    20 * flagged_records > record_count AS is_alert
FROM records
GROUP BY hour_start
