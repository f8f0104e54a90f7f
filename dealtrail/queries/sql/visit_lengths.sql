-- The rows of the duration model, without its prediction.
SELECT
    _kafka_partition, _kafka_offset, deal_id, stage, actual_hours,
    CASE
        WHEN actual_hours IS NULL THEN 'unlabelled'
        WHEN event_date < DATE '2024-03-01' THEN 'train'
        ELSE 'test'
    END AS data_split
FROM (${stage_visits})
