SELECT * FROM (
    SELECT
        'dim_deals' AS model_name,
        unnest([
            if(deal_surrogate_key IS NULL, 'deal_surrogate_key', NULL),
            if(deal_id IS NULL, 'deal_id', NULL),
            if(deal_stage IS NULL, 'deal_stage', NULL),
            if(deal_value IS NULL, 'deal_value', NULL),
            if(is_current IS NULL, 'is_current', NULL)
        ]) AS column_name,
        deal_id,
        valid_from AS row_time
    FROM (${dim_deals})
    UNION ALL
    SELECT
        'stage_transitions',
        unnest([
            if(deal_id IS NULL, 'deal_id', NULL),
            if(from_stage IS NULL, 'from_stage', NULL),
            if(to_stage IS NULL, 'to_stage', NULL),
            if(hours_in_stage IS NULL, 'hours_in_stage', NULL)
        ]),
        deal_id,
        transitioned_at
    FROM (${stage_transitions})
)
WHERE column_name IS NOT NULL
