-- Each event once for every funnel stage that it shows its deal to have reached.
SELECT deal_id, deal_vertical, stage, stage_order
FROM staged_deal_events
JOIN (${stage_weights})
    ON stage_order = 1 OR (new_stage = stage AND event_type IN ('stage_changed', 'deal_lost'))
