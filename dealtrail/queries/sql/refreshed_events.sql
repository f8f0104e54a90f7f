-- The staged events once the waiting records have been landed as well.
WITH landed AS MATERIALIZED (${bronze_schema_evolution})
SELECT * FROM (WITH raw_deal_events AS (FROM landed) SELECT * FROM (${staging_view}))
