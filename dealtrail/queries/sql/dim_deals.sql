WITH numbered AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY deal_id
            ORDER BY event_timestamp NULLS FIRST, _kafka_partition, _kafka_offset
        ) AS step
    FROM staged_deal_events
),
openers AS (
    SELECT this.*
    FROM numbered AS this
    LEFT JOIN numbered AS earlier
        ON earlier.deal_id IS NOT DISTINCT FROM this.deal_id AND earlier.step = this.step - 1
    WHERE earlier.new_stage IS NULL
        OR this.deal_owner <> earlier.deal_owner
        OR this.deal_name <> earlier.deal_name
        OR this.deal_value <> earlier.deal_value
        OR this.new_stage <> earlier.new_stage
        OR this.deal_vertical <> earlier.deal_vertical
)
SELECT
    md5(format(
        '{}-{}{}', deal_id, make_timestamp(epoch_us(event_timestamp))::VARCHAR,
        row_number() OVER deal
    )) AS deal_surrogate_key,
    deal_id, deal_owner, deal_name, deal_value, new_stage AS deal_stage, deal_vertical,
    event_timestamp AS valid_from,
    lead(event_timestamp) OVER deal AS valid_to,
    valid_to IS NULL AS is_current
FROM openers
WINDOW deal AS (PARTITION BY deal_id ORDER BY step)
