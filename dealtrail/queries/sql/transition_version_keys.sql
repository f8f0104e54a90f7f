WITH versions AS (SELECT *, coalesce(valid_to, 'infinity') AS valid_until FROM (${dated_versions}))
SELECT
    _kafka_partition, _kafka_offset, moves.deal_id,
    event_timestamp AS transitioned_at,
    during.deal_surrogate_key,
    earlier.deal_surrogate_key AS prior_surrogate_key,
    earlier.deal_owner AS prior_owner,
    earlier.deal_value AS prior_value
FROM staged_deal_events AS moves
LEFT JOIN versions AS during ON during.deal_id = moves.deal_id
    AND during.valid_from <= event_timestamp AND event_timestamp < during.valid_until
LEFT JOIN versions AS earlier ON earlier.deal_id = moves.deal_id
    AND earlier.valid_from < event_timestamp AND event_timestamp <= earlier.valid_until
WHERE event_type IN ('stage_changed', 'deal_lost')
