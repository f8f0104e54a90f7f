WITH records AS (
    SELECT *, if(record_timestamp < TIMESTAMPTZ '2024-04-15 00:00:00Z', 1, 2) AS landed_in
    FROM deal_topic
)
SELECT
    run_number,
    record_partition AS _kafka_partition,
    count(*) AS stored_rows,
    count(*) FILTER (landed_in = run_number) AS added_rows,
    count(DISTINCT record_offset) AS distinct_offsets,
    max(record_offset) AS last_offset
FROM (SELECT *, unnest(range(landed_in, 4))::INT AS run_number FROM records)
GROUP BY run_number, record_partition
