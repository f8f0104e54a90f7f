-- Without the JSON text, whose spelling is free.
SELECT
    deal_id AS record_key,
    row_number() OVER (PARTITION BY deal_id ORDER BY event_timestamp NULLS FIRST, outbox_id)
        AS send_position,
    event_id,
    deal_name,
    if(isfinite(deal_value_rm), deal_value_rm, NULL) AS deal_value_rm,
    replace(
        strftime(make_timestamp(epoch_us(event_timestamp)) + INTERVAL 8 HOUR,
        '%Y-%m-%dT%H:%M:%S.%f'),
        '.000000',
        ''
    ) || '+08:00' AS wire_timestamp,
    metadata.vertical
FROM crm_outbox
