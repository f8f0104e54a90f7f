WITH assessed AS (
    SELECT
        mart,
        row_label,
        if(mart = 'rep_performance', NULL, stage_order) AS stage_order,
        mart <> 'rep_performance' AND row_label IS NOT NULL AND stage IS NULL AS is_unknown_stage,
        NOT bool_or(is_unknown_stage) OVER (PARTITION BY mart) AS served,
        coalesce(
            figures -> 'conversion_rate', figures -> 'median_days', figures -> 'won_value',
            figures -> 'weighted_value'
        )::DOUBLE AS figure
    FROM (${mart_rows})
    LEFT JOIN (${stage_weights}) ON stage = row_label
),
ranked AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY mart
            ORDER BY stage_order NULLS LAST, figure DESC NULLS LAST, row_label NULLS FIRST
        ) AS place
    FROM assessed
)
SELECT
    unnest(['live', 'snapshot']) AS origin, mart, row_label, is_unknown_stage, served,
    if(served, place, NULL) AS sort_position,
    if(served, figure, NULL) AS main_value
FROM ranked
