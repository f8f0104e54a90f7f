SELECT mart, row_label, measure_name, (figures -> measure_name)::DOUBLE AS measure_value, mart_rows
FROM (
    SELECT *, unnest(json_keys(figures)) AS measure_name
    FROM (SELECT *, count(*) OVER (PARTITION BY mart) AS mart_rows FROM (${mart_rows}))
)
WHERE measure_name NOT IN ('stage', 'deal_stage', 'deal_owner', 'stage_order')
