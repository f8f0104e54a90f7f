SELECT
    deal_id, event_timestamp, event_type, old_stage, new_stage, deal_value, deal_owner,
    count(DISTINCT event_id) AS event_ids
FROM (${placeable_events})
GROUP BY ALL
HAVING event_ids > 1
