WITH queued AS (
    SELECT *, if(event_timestamp >= TIMESTAMPTZ '2024-04-15 00:00:00Z', 2, 1) AS sent_in
    FROM crm_outbox
),
runs AS (
    SELECT
        run_number,
        count(*) FILTER (sent_in >= run_number) AS offered_records,
        count(*) FILTER (sent_in = run_number) AS delivered_records,
        count(*) FILTER (sent_in > run_number) AS failed_records
    FROM queued, (VALUES (1), (2)) AS numbers(run_number)
    GROUP BY run_number
)
SELECT
    run_number,
    deal_id AS record_key,
    count(*) FILTER (sent_in <= run_number) AS stored_records,
    last(event_id ORDER BY event_timestamp NULLS FIRST, outbox_id) FILTER (sent_in <= run_number)
        AS last_event_id,
    offered_records, delivered_records, failed_records, failed_records = 0 AS succeeded
FROM queued, runs
GROUP BY ALL
