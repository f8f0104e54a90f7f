SELECT
    bronze_rows,
    silver_rows,
    bronze_rows - silver_rows AS deduped_rows,
    duplicate_event_ids,
    if(silver_rows = 0, 'empty', '') AS failed_rules,
    silver_rows > 0 AS passed
FROM (SELECT count(*) AS bronze_rows FROM raw_deal_events)
POSITIONAL JOIN (
    SELECT count(*) AS silver_rows, count(event_id) - count(DISTINCT event_id)
        AS duplicate_event_ids
    FROM (${silver_rebuild})
)
