WITH documents AS MATERIALIZED (
    SELECT row_number() OVER () AS number, _kafka_timestamp, doc
    FROM (${parsed_events}) WHERE doc IS NOT NULL
),
objects AS (
    SELECT *, '' AS prefix FROM documents
    UNION ALL
    SELECT number, _kafka_timestamp, doc -> '$.metadata', 'metadata.' FROM documents
    WHERE json_type(doc, '$.metadata') = 'OBJECT'
),
fields AS (
    SELECT DISTINCT
        number,
        _kafka_timestamp,
        prefix || field.key AS field_path,
        CASE
            WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type)
        END AS json_type,
        CASE
            WHEN field_path = 'deal_value_rm' THEN 'number'
            WHEN field_path = 'metadata' THEN 'object'
            WHEN field_path IN (
                'event_id', 'deal_id', 'event_type', 'owner', 'deal_name', 'old_stage', 'new_stage',
                'timestamp', 'metadata.source', 'metadata.vertical'
            ) THEN 'string'
        END AS declared_type
    FROM objects, LATERAL json_each(doc) AS field
)
SELECT
    field_path,
    json_type,
    CASE
        WHEN declared_type IS NULL THEN 'undeclared'
        WHEN json_type IN (declared_type, 'null') THEN 'declared'
        ELSE 'wrong_type'
    END AS verdict,
    count(*) AS row_count,
    min(_kafka_timestamp) AS first_seen,
    max(_kafka_timestamp) AS last_seen
FROM fields
GROUP BY ALL
