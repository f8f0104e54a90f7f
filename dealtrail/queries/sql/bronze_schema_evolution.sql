-- Bronze after the waiting records were appended to the landed ones.
SELECT * EXCLUDE (_ingested_at) FROM raw_deal_events
UNION ALL BY NAME
SELECT * FROM (${topic_as_bronze})
