-- Every bronze row with its payload's fields.
WITH documents AS (
    SELECT
        *,
        CASE WHEN json_type(try_cast(raw_payload AS JSON)) = 'OBJECT' THEN raw_payload::JSON END
            AS doc,
        doc ->> '$.timestamp' AS time_text
    FROM raw_deal_events
)
SELECT
    doc ->> '$.event_id' AS event_id,
    doc ->> '$.deal_id' AS deal_id,
    doc ->> '$.event_type' AS event_type,
    doc ->> '$.owner' AS owner,
    doc ->> '$.deal_name' AS deal_name,
    CASE WHEN json_type(doc, '$.deal_value_rm') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN
        try_cast(round(try_cast(doc ->> '$.deal_value_rm' AS DECIMAL(38, 18)), 2) AS DECIMAL(10, 2))
    END AS deal_value_rm,
    doc ->> '$.old_stage' AS old_stage,
    doc ->> '$.new_stage' AS new_stage,
    CASE WHEN regexp_matches(time_text, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d') THEN
        try_cast(
            CASE WHEN regexp_matches(time_text, '(Z|[+-]\d\d:\d\d)$') THEN time_text
            ELSE time_text || 'Z' END AS TIMESTAMPTZ
        )
    END AS event_timestamp,
    doc ->> '$.metadata.source' AS metadata_source,
    doc ->> '$.metadata.vertical' AS metadata_vertical,
    _kafka_partition,
    _kafka_offset,
    _kafka_timestamp,
    coalesce(regexp_full_match(raw_payload, '[ \t\r\n]*'), true) AS is_malformed,
    documents.deal_id AS record_key,
    raw_payload,
    doc
FROM documents
