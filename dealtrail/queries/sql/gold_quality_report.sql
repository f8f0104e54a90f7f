WITH cells AS (${checked_values}),
offences AS (
    SELECT model_name, column_name, 'not_null' AS rule_name FROM cells WHERE cell IS NULL
    UNION ALL
    SELECT model_name, column_name, 'unique' FROM cells
    GROUP BY model_name, column_name, cell HAVING count(cell) > 1
    UNION ALL SELECT model_name, column_name, 'accepted_values' FROM (${check_accepted_values})
    UNION ALL SELECT 'dim_deals', 'deal_value', 'accepted_range' FROM (${check_accepted_range})
    UNION ALL SELECT 'dim_deals', 'deal_id', 'one_current' FROM (${check_one_current_row})
    UNION ALL SELECT 'dim_deals', 'deal_id', 'lost_transition' FROM (${lost_without_transition})
    UNION ALL
    SELECT 'stage_transitions', 'deal_id', 'relationships'
    FROM (${stage_transitions}) ANTI JOIN (${dim_deals}) USING (deal_id) WHERE deal_id IS NOT NULL
    UNION ALL
    SELECT 'conversion_funnel', 'stage', 'never_grows'
    FROM (${check_funnel_never_grows}) WHERE is_overall
    UNION ALL SELECT 'rep_performance', 'deal_owner', 'buckets_add_up' FROM (${check_value_buckets})
),
checks AS (
    SELECT model_name, column_name, unnest(rules) AS rule_name
    FROM (
        VALUES
            ('dim_deals', 'deal_surrogate_key', ['not_null', 'unique']),
            ('dim_deals', 'deal_id', ['not_null', 'one_current', 'lost_transition']),
            ('dim_deals', 'deal_stage', ['not_null', 'accepted_values']),
            ('dim_deals', 'deal_value', ['not_null', 'accepted_range']),
            ('dim_deals', 'is_current', ['not_null']),
            ('stage_transitions', 'deal_id', ['not_null', 'relationships']),
            ('stage_transitions', 'from_stage', ['not_null', 'accepted_values']),
            ('stage_transitions', 'to_stage', ['not_null', 'accepted_values']),
            ('stage_transitions', 'hours_in_stage', ['not_null']),
            ('conversion_funnel', 'stage', ['not_null', 'unique', 'accepted_values']),
            ('conversion_funnel', 'stage', ['never_grows']),
            ('stage_velocity', 'stage', ['not_null', 'unique', 'accepted_values']),
            ('rep_performance', 'deal_owner', ['not_null', 'unique', 'buckets_add_up']),
            ('revenue_forecast', 'deal_stage', ['not_null', 'unique'])
    ) AS suites(model_name, column_name, rules)
)
SELECT checks.*, count(offences.rule_name) AS failures, failures = 0 AS passed
FROM checks
LEFT JOIN offences USING (model_name, column_name, rule_name)
GROUP BY checks.model_name, checks.column_name, checks.rule_name
