SELECT
    deal_id,
    count(*) AS event_count,
    min(event_timestamp) FILTER (event_type = 'deal_created') AS created_at,
    min(event_timestamp) FILTER (is_move AND new_stage = 'Quoted') AS quoted_at,
    min(event_timestamp) FILTER (is_move AND new_stage = 'Won') AS won_at,
    min(event_timestamp) FILTER (is_move AND new_stage = 'Invoiced') AS invoiced_at,
    min(event_timestamp) FILTER (is_move AND new_stage = 'Lost') AS lost_at,
    if(won_at >= created_at, (epoch_us(won_at) - epoch_us(created_at)) // 3600000000, NULL)
        AS hours_to_win,
    count(*) FILTER (is_move AND entered.stage_order < exited.stage_order) AS backward_moves
FROM (${placeable_events})
LEFT JOIN (${stage_weights}) AS exited ON exited.stage = old_stage
LEFT JOIN (${stage_weights}) AS entered ON entered.stage = new_stage
GROUP BY deal_id
