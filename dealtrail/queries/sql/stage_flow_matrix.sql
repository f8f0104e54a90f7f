SELECT
    from_stage,
    to_stage,
    CASE
        WHEN to_stage = 'Lost' THEN 'lost'
        WHEN entered.stage IS NULL OR exited.stage IS NULL THEN 'other'
        WHEN entered.stage_order < exited.stage_order THEN 'backward'
        WHEN entered.stage_order = exited.stage_order THEN 'same'
        WHEN entered.stage_order = exited.stage_order + 1 THEN 'forward'
        ELSE 'skip'
    END AS move_kind,
    count(*) AS moves,
    count(DISTINCT deal_id) AS deal_count,
    coalesce(sum(deal_value), 0) AS moved_value,
    moves / sum(moves) OVER (PARTITION BY from_stage) AS exit_share
FROM (${stage_transitions})
LEFT JOIN (${stage_weights}) AS exited ON exited.stage = from_stage
LEFT JOIN (${stage_weights}) AS entered ON entered.stage = to_stage
GROUP BY 1, 2, 3
