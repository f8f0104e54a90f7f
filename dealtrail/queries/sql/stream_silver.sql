WITH raw_deal_events AS (${topic_as_bronze})
SELECT * FROM (${silver_rebuild})
