SELECT DISTINCT
    _kafka_partition, _kafka_offset, event_id, record_key,
    deal_id AS payload_deal_id,
    CASE
        WHEN record_key IS NULL THEN 'no_key'
        WHEN translate(record_key, capitals, lower(capitals))
            = translate(deal_id, capitals, lower(capitals)) THEN 'case_only'
        ELSE 'other_deal'
    END AS problem
FROM (SELECT *, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals FROM (${parsed_events}))
WHERE deal_id IS NOT NULL AND deal_id IS DISTINCT FROM record_key
